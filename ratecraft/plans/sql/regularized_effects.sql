WITH ri AS (
  SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + 5.25) AS b FROM train CROSS JOIN mu GROUP BY item_id
),
ru AS (
  SELECT t.user_id, count(*) AS n, sum(t.rating - mu - ri.b) / (count(*) + 5.25) AS b
  FROM train t CROSS JOIN mu JOIN ri USING (item_id) GROUP BY t.user_id
),
rl AS (
  SELECT t.review_lag, count(*) AS n, sum(t.rating - mu - ri.b - ru.b) / (count(*) + 5.25) AS b
  FROM train t CROSS JOIN mu JOIN ri USING (item_id) JOIN ru USING (user_id) GROUP BY t.review_lag
)
SELECT 'item' AS effect, item_id AS key_id, n, b AS value FROM ri
UNION ALL SELECT 'user', user_id, n, b FROM ru
UNION ALL SELECT 'lag', CAST(review_lag AS BIGINT), n, b FROM rl
