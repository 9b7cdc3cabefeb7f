SELECT user_id, item_id, count(*) AS n_rows,
       count(DISTINCT (rating IS NULL, coalesce(rating, 0), epoch_s IS NULL, coalesce(epoch_s, 0))) AS n_versions,
       min(epoch_s) AS min_epoch_s, max(epoch_s) AS max_epoch_s
FROM ratings GROUP BY user_id, item_id HAVING count(*) > 1
