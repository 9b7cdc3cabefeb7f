WITH d AS (
  SELECT CAST(user_id AS DOUBLE) AS user_id, CAST(item_id AS DOUBLE) AS item_id, rating,
         CAST(epoch(rated_at) AS DOUBLE) AS rated_at, CAST(release_year AS DOUBLE) AS release_year,
         CAST(review_lag AS DOUBLE) AS review_lag, title, genres
  FROM development
),
nums AS (UNPIVOT d ON user_id, item_id, rating, rated_at, release_year, review_lag
         INTO NAME column_name VALUE x),
stats AS (
  SELECT column_name, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max
  FROM nums GROUP BY column_name
),
counts AS (
  SELECT count(*) AS n,
         count(*) - count(user_id) AS user_id, count(*) - count(item_id) AS item_id,
         count(*) - count(rating) AS rating, count(*) - count(rated_at) AS rated_at,
         count(*) - count(release_year) AS release_year, count(*) - count(review_lag) AS review_lag,
         count(*) - count(title) AS title, count(*) - count(genres) AS genres
  FROM d
),
nulls AS (UNPIVOT (SELECT * EXCLUDE (n) FROM counts) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
SELECT nulls.column_name, (SELECT n FROM counts) AS n, nulls.n_null,
       s.min, s.q1, s.median, s.mean, s.q3, s.max
FROM nulls LEFT JOIN stats s USING (column_name)
