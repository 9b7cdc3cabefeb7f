WITH folds AS MATERIALIZED (
  SELECT *, CAST(1 + ('0x' || substr(md5('17:' || user_id || ':' || item_id), 1, 8))::UBIGINT % 10 AS INTEGER) AS fold
  FROM development
),
fits AS (SELECT CAST(g AS INTEGER) AS g FROM range(1, 11) t(g)),
cl AS (SELECT CAST(i AS DOUBLE) / 4 AS lam FROM range(0, 41) t(i)),
cvtrain AS MATERIALIZED (SELECT d.*, fits.g FROM folds d JOIN fits ON d.fold <> fits.g),
cmu AS MATERIALIZED (SELECT g, avg(rating) AS mu FROM cvtrain GROUP BY g),
ci AS MATERIALIZED (
  SELECT c.g, l.lam, d.item_id, sum(d.rating - c.mu) / (count(*) + l.lam) AS b
  FROM cvtrain d JOIN cmu c ON d.g = c.g CROSS JOIN cl l GROUP BY c.g, l.lam, d.item_id
),
cu AS MATERIALIZED (
  SELECT c.g, i.lam, d.user_id, sum(d.rating - c.mu - i.b) / (count(*) + i.lam) AS b
  FROM cvtrain d JOIN cmu c ON d.g = c.g JOIN ci i ON i.g = c.g AND i.item_id = d.item_id
  GROUP BY c.g, i.lam, d.user_id
),
cg AS MATERIALIZED (
  SELECT c.g, i.lam, d.review_lag, sum(d.rating - c.mu - i.b - u.b) / (count(*) + i.lam) AS b
  FROM cvtrain d JOIN cmu c ON d.g = c.g JOIN ci i ON i.g = c.g AND i.item_id = d.item_id
  JOIN cu u ON u.g = c.g AND u.lam = i.lam AND u.user_id = d.user_id
  GROUP BY c.g, i.lam, d.review_lag
),
held_out AS MATERIALIZED (
  SELECT c.g, i.lam, d.user_id, d.review_lag, d.rating, c.mu + i.b AS partial
  FROM folds d JOIN cmu c ON d.fold = c.g
  JOIN ci i ON i.g = c.g AND i.item_id = d.item_id
),
scored AS MATERIALIZED (
  SELECT h.g, h.lam, h.review_lag, h.rating, h.partial + u.b AS partial
  FROM held_out h JOIN cu u ON u.g = h.g AND u.lam = h.lam AND u.user_id = h.user_id
),
per_fold AS (
  SELECT s.g, s.lam, CASE WHEN count(*) FILTER (WHERE (s.partial + lg.b) IS NULL OR isnan(s.partial + lg.b)) = 0 THEN sqrt(avg(power(s.rating - (s.partial + lg.b), 2))) END AS rmse
  FROM scored s
  LEFT JOIN cg lg ON lg.g = s.g AND lg.lam = s.lam AND (lg.review_lag IS NULL) = (s.review_lag IS NULL) AND coalesce(lg.review_lag, 0) = coalesce(s.review_lag, 0)
  GROUP BY s.g, s.lam
)
SELECT lam, CASE WHEN count(*) FILTER (WHERE rmse IS NULL) = 0 AND count(*) = 10 THEN avg(rmse) END AS cv_rmse
FROM per_fold GROUP BY lam
