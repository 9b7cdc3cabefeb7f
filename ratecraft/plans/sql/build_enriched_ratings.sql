SELECT r.user_id, r.item_id, r.rating, r.epoch_s, t.title, t.genres
FROM r LEFT JOIN titles t USING (item_id)
