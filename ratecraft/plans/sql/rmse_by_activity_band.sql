WITH user_train AS (SELECT user_id, count(*) AS train_n FROM train GROUP BY user_id)
SELECT CAST(floor(log10(u.train_n)) AS INTEGER) AS band, count(DISTINCT p.user_id) AS n_users,
       count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) = 0
            THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse
FROM lag_pred p JOIN user_train u ON p.user_id = u.user_id
GROUP BY 1
