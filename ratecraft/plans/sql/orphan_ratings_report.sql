SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users,
       min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
FROM r WHERE item_id NOT IN (SELECT item_id FROM titles)
GROUP BY item_id
