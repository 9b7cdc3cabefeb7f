WITH dated AS (SELECT user_id, item_id, review_lag, rating, CAST(year(rated_at) AS INTEGER) AS year FROM f),
years AS (SELECT DISTINCT year AS y FROM dated),
past AS MATERIALIZED (
  SELECT y, user_id, item_id, review_lag, rating, avg(rating) OVER (PARTITION BY y) AS mu FROM years JOIN dated ON year < y
),
means AS (SELECT DISTINCT y, mu FROM past),
bi AS (SELECT y, item_id, sum(rating - mu) / (count(*) + 5.25) AS b FROM past GROUP BY ALL),
bu AS (
  SELECT y, user_id, sum(rating - mu - bi.b) / (count(*) + 5.25) AS b FROM past JOIN bi USING (y, item_id) GROUP BY ALL
),
bl AS (
  SELECT y, review_lag, sum(rating - mu - bi.b - bu.b) / (count(*) + 5.25) AS b
  FROM past JOIN bi USING (y, item_id) JOIN bu USING (y, user_id) GROUP BY ALL
),
scored AS (
  SELECT d.year, rating - mu AS plain, bi.b IS NOT NULL AND bu.b IS NOT NULL AS known,
         rating - mu - coalesce(bi.b, 0) - coalesce(bu.b, 0) - coalesce(bl.b, 0) AS error
  FROM dated d LEFT JOIN means m ON d.year = m.y LEFT JOIN bi ON d.year = bi.y AND d.item_id = bi.item_id
  LEFT JOIN bu ON d.year = bu.y AND d.user_id = bu.user_id
  LEFT JOIN bl ON d.year = bl.y AND d.review_lag IS NOT DISTINCT FROM bl.review_lag
)
SELECT year, count(*) AS n, count_if(known) AS n_known, sqrt(avg(plain * plain)) AS mean_rmse,
       sqrt(avg(error * error)) AS rmse, sqrt(avg(error * error) FILTER (known)) AS known_rmse
FROM scored GROUP BY year
