WITH fl AS (SELECT CAST(i AS DOUBLE) / 10 AS lam FROM range(30, 81) t(i)),
fmu AS (SELECT mu FROM mu),
fi AS (
  SELECT l.lam, d.item_id, sum(d.rating - fmu.mu) / (count(*) + l.lam) AS b
  FROM development d CROSS JOIN fmu CROSS JOIN fl l GROUP BY l.lam, d.item_id
),
fu AS (
  SELECT i.lam, d.user_id, sum(d.rating - fmu.mu - i.b) / (count(*) + i.lam) AS b
  FROM development d CROSS JOIN fmu JOIN fi i ON i.item_id = d.item_id GROUP BY i.lam, d.user_id
),
fg AS (
  SELECT i.lam, d.review_lag, sum(d.rating - fmu.mu - i.b - u.b) / (count(*) + i.lam) AS b
  FROM development d CROSS JOIN fmu JOIN fi i ON i.item_id = d.item_id
  JOIN fu u ON u.user_id = d.user_id AND u.lam = i.lam
  GROUP BY i.lam, d.review_lag
),
fs AS (
  SELECT l.lam, CASE WHEN count(*) FILTER (WHERE (fmu.mu + i.b + u.b + g.b) IS NULL OR isnan(fmu.mu + i.b + u.b + g.b)) = 0 THEN sqrt(avg(power(rating - (fmu.mu + i.b + u.b + g.b), 2))) END AS rmse
  FROM validation v CROSS JOIN fmu CROSS JOIN fl l
  LEFT JOIN fi i ON i.item_id = v.item_id AND i.lam = l.lam
  LEFT JOIN fu u ON u.user_id = v.user_id AND u.lam = l.lam
  LEFT JOIN fg g ON g.review_lag IS NOT DISTINCT FROM v.review_lag AND g.lam = l.lam
  GROUP BY l.lam
)
SELECT lam, (SELECT mu FROM fmu) AS mu, rmse FROM fs WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1
