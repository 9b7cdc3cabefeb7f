WITH arrived AS (
  SELECT item_id, user_id, rating, year(make_timestamp(epoch_s * 1000000)) - release_year AS raw_lag
  FROM parsed LEFT JOIN title_feats USING (item_id) WHERE reason IS NULL
),
errors AS (
  SELECT power(rating - (mu + b_item + b_user + b_lag), 2) AS e
  FROM arrived a CROSS JOIN mu LEFT JOIN b_item USING (item_id) LEFT JOIN b_user USING (user_id)
  LEFT JOIN b_lag l ON l.review_lag IS NOT DISTINCT FROM CASE WHEN a.raw_lag >= 0 THEN a.raw_lag END
)
SELECT count(*) AS n_lines, count(e) AS n_scored, sqrt(avg(e)) AS rmse FROM errors
