WITH
-- R: valid snapshot rows (half-star rating, time present and not negative), newest
-- per (user, item), ties to the larger rating.
valid_ratings AS (
  SELECT user_id, item_id, rating, epoch_s FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND epoch_s IS NOT NULL AND epoch_s >= 0
),
r AS MATERIALIZED (
  SELECT user_id, item_id, rating, epoch_s FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) AS rn
    FROM valid_ratings) WHERE rn = 1
),
title_feats AS (
  SELECT item_id, title, genres,
         CASE WHEN length(title) >= 5
                   AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}')
              THEN CAST(substr(title, length(title) - 4, 4) AS INTEGER) END AS release_year
  FROM titles
),
f_base AS (
  SELECT r.user_id, r.item_id, r.rating, make_timestamp(r.epoch_s * 1000000) AS rated_at,
         t.title, t.genres, t.release_year
  FROM r LEFT JOIN title_feats t USING (item_id)
),
-- F: base columns, review lag (negative lags become null) and the twenty genre flags,
-- each set when genres contains its pattern (noGenre: 'no genres listed',
-- FilmNoir: 'Film-Noir', SciFi: 'Sci-Fi', the others their own name).
f AS MATERIALIZED (
  SELECT user_id, item_id, rating, rated_at, title, genres, release_year,
         CASE WHEN year(rated_at) - release_year >= 0 THEN year(rated_at) - release_year END AS review_lag,
         CAST(contains(genres, 'no genres listed') AS INTEGER) AS noGenre,
         CAST(contains(genres, 'Action') AS INTEGER) AS Action,
         CAST(contains(genres, 'Adventure') AS INTEGER) AS Adventure,
         CAST(contains(genres, 'Animation') AS INTEGER) AS Animation,
         CAST(contains(genres, 'Children') AS INTEGER) AS Children,
         CAST(contains(genres, 'Comedy') AS INTEGER) AS Comedy,
         CAST(contains(genres, 'Crime') AS INTEGER) AS Crime,
         CAST(contains(genres, 'Documentary') AS INTEGER) AS Documentary,
         CAST(contains(genres, 'Drama') AS INTEGER) AS Drama,
         CAST(contains(genres, 'Fantasy') AS INTEGER) AS Fantasy,
         CAST(contains(genres, 'Film-Noir') AS INTEGER) AS FilmNoir,
         CAST(contains(genres, 'Horror') AS INTEGER) AS Horror,
         CAST(contains(genres, 'IMAX') AS INTEGER) AS IMAX,
         CAST(contains(genres, 'Musical') AS INTEGER) AS Musical,
         CAST(contains(genres, 'Mystery') AS INTEGER) AS Mystery,
         CAST(contains(genres, 'Romance') AS INTEGER) AS Romance,
         CAST(contains(genres, 'Sci-Fi') AS INTEGER) AS SciFi,
         CAST(contains(genres, 'Thriller') AS INTEGER) AS Thriller,
         CAST(contains(genres, 'War') AS INTEGER) AS War,
         CAST(contains(genres, 'Western') AS INTEGER) AS Western
  FROM f_base
),
-- Outer hold-out (seed 1, p 0.1): quartile strata, first ceil(n/10) rows per stratum by md5.
h1_cuts AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS c FROM f),
h1 AS (
  SELECT f.*, 1 + len(list_filter(c[2:len(c) - 1], lambda x: f.rating > x)) AS stratum,
         md5('1:' || f.user_id || ':' || f.item_id) AS h
  FROM f, h1_cuts
),
h1_flag AS (
  SELECT * EXCLUDE (h, rn, n_stratum), rn <= (n_stratum + 9) // 10 AS is_holdout FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, item_id) AS rn,
           count(*) OVER (PARTITION BY stratum) AS n_stratum FROM h1)
),
h1_kept AS (SELECT * FROM h1_flag WHERE NOT is_holdout),
outer_split AS MATERIALIZED (
  SELECT * EXCLUDE (stratum, is_holdout, seen_user, seen_item),
         CASE WHEN is_holdout AND seen_user AND seen_item THEN 'validation' ELSE 'development' END AS split
  FROM (SELECT *, user_id IN (SELECT user_id FROM h1_kept) AS seen_user,
               item_id IN (SELECT item_id FROM h1_kept) AS seen_item FROM h1_flag)
),
development AS (SELECT * EXCLUDE (split) FROM outer_split WHERE split = 'development'),
validation AS (SELECT * EXCLUDE (split) FROM outer_split WHERE split = 'validation'),
-- Inner hold-out of development (seed 17, p 0.1); cold test rows are dropped.
h2_cuts AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS c FROM development),
h2 AS (
  SELECT d.*, 1 + len(list_filter(c[2:len(c) - 1], lambda x: d.rating > x)) AS stratum,
         md5('17:' || d.user_id || ':' || d.item_id) AS h
  FROM development d, h2_cuts
),
h2_flag AS (
  SELECT * EXCLUDE (h, rn, n_stratum), rn <= (n_stratum + 9) // 10 AS is_holdout FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, item_id) AS rn,
           count(*) OVER (PARTITION BY stratum) AS n_stratum FROM h2)
),
h2_kept AS (SELECT * FROM h2_flag WHERE NOT is_holdout),
inner_split AS MATERIALIZED (
  SELECT * EXCLUDE (stratum, is_holdout), CASE WHEN is_holdout THEN 'test' ELSE 'train' END AS split
  FROM h2_flag
  WHERE NOT is_holdout OR (user_id IN (SELECT user_id FROM h2_kept) AND item_id IN (SELECT item_id FROM h2_kept))
),
train AS (SELECT * EXCLUDE (split) FROM inner_split WHERE split = 'train'),
test AS (SELECT * EXCLUDE (split) FROM inner_split WHERE split = 'test'),
-- Lag model on train: mean, then item, user and lag effects, each on the residual of the earlier ones.
mu AS (SELECT avg(rating) AS mu FROM train),
b_item AS (SELECT item_id, count(*) AS n, avg(rating - mu) AS b_item FROM train, mu GROUP BY item_id),
b_user AS (
  SELECT t.user_id, count(*) AS n, avg(t.rating - mu - i.b_item) AS b_user
  FROM train t JOIN b_item i USING (item_id) CROSS JOIN mu GROUP BY t.user_id
),
b_lag AS (
  SELECT t.review_lag, count(*) AS n, avg(t.rating - mu - i.b_item - u.b_user) AS b_lag
  FROM train t JOIN b_item i USING (item_id) JOIN b_user u USING (user_id) CROSS JOIN mu
  GROUP BY t.review_lag
),
lag_pred AS (
  SELECT t.*, mu + i.b_item + u.b_user + l.b_lag AS prediction
  FROM test t CROSS JOIN mu
  LEFT JOIN b_item i ON t.item_id = i.item_id
  LEFT JOIN b_user u ON t.user_id = u.user_id
  LEFT JOIN b_lag l ON t.review_lag IS NOT DISTINCT FROM l.review_lag
),
-- Regularized sweep on train, scored on test: lambda = i/4 for i = 0..40, every
-- effect sum(residual) / (n + lambda), fitted in order.
sweep_lams AS (SELECT CAST(i AS DOUBLE) / 4 AS lam FROM range(0, 41) t(i)),
sw_item AS (
  SELECT l.lam, t.item_id, sum(t.rating - mu) / (count(*) + l.lam) AS b
  FROM train t CROSS JOIN mu CROSS JOIN sweep_lams l GROUP BY l.lam, t.item_id
),
sw_user AS (
  SELECT i.lam, t.user_id, sum(t.rating - mu - i.b) / (count(*) + i.lam) AS b
  FROM train t CROSS JOIN mu JOIN sw_item i ON i.item_id = t.item_id GROUP BY i.lam, t.user_id
),
sw_lag AS (
  SELECT i.lam, t.review_lag, sum(t.rating - mu - i.b - u.b) / (count(*) + i.lam) AS b
  FROM train t CROSS JOIN mu JOIN sw_item i ON i.item_id = t.item_id
  JOIN sw_user u ON u.user_id = t.user_id AND u.lam = i.lam
  GROUP BY i.lam, t.review_lag
),
sweep AS (
  SELECT l.lam,
         CASE WHEN count(*) FILTER (WHERE mu + i.b + u.b + g.b IS NULL OR isnan(mu + i.b + u.b + g.b)) = 0
              THEN sqrt(avg(power(t.rating - (mu + i.b + u.b + g.b), 2))) END AS rmse
  FROM test t CROSS JOIN mu CROSS JOIN sweep_lams l
  LEFT JOIN sw_item i ON i.item_id = t.item_id AND i.lam = l.lam
  LEFT JOIN sw_user u ON u.user_id = t.user_id AND u.lam = l.lam
  LEFT JOIN sw_lag g ON g.review_lag IS NOT DISTINCT FROM t.review_lag AND g.lam = l.lam
  GROUP BY l.lam
),
best AS (SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1)
