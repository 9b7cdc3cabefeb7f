SELECT user_id, item_id, rating, rated_at, title, genres FROM development ORDER BY user_id, item_id LIMIT 6
