SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       CAST(sum(CASE WHEN review_lag IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_lag,
       avg(rating) AS mean_rating
FROM (SELECT user_id, item_id, rating, review_lag, split FROM outer_split
      UNION ALL SELECT user_id, item_id, rating, review_lag, split FROM inner_split)
GROUP BY split
