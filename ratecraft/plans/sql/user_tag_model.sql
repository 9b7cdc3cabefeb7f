WITH ri AS (SELECT item_id, sum(rating - mu) / (count(*) + 5.25) AS b FROM train CROSS JOIN mu GROUP BY item_id),
ru AS (
  SELECT user_id, sum(rating - mu - ri.b) / (count(*) + 5.25) AS b FROM train CROSS JOIN mu JOIN ri USING (item_id) GROUP BY user_id
),
rl AS (
  SELECT review_lag, sum(rating - mu - ri.b - ru.b) / (count(*) + 5.25) AS b
  FROM train CROSS JOIN mu JOIN ri USING (item_id) JOIN ru USING (user_id) GROUP BY review_lag
),
both_sets AS (
  SELECT s.*, mu + ri.b + ru.b + coalesce(rl.b, 0) AS base
  FROM (SELECT true AS is_train, * FROM train UNION ALL BY NAME SELECT false AS is_train, * FROM test) s
  CROSS JOIN mu JOIN ri USING (item_id) JOIN ru USING (user_id) LEFT JOIN rl ON rl.review_lag IS NOT DISTINCT FROM s.review_lag
),
flag_rows AS (
  UNPIVOT (SELECT is_train, user_id, item_id, rating, base, noGenre, Action, Adventure, Animation, Children, Comedy, Crime, Documentary, Drama, Fantasy, FilmNoir, Horror, IMAX, Musical, Mystery, Romance, SciFi, Thriller, War, Western FROM both_sets)
  ON COLUMNS(* EXCLUDE (is_train, user_id, item_id, rating, base)) INTO NAME flag_name VALUE flag
),
taste AS (
  SELECT user_id, flag_name, sum(rating - base) / (count(*) + 5.25) AS preference
  FROM flag_rows WHERE is_train AND flag = 1 GROUP BY user_id, flag_name
),
added AS (
  SELECT user_id, item_id, sum(preference) AS b FROM flag_rows JOIN taste USING (user_id, flag_name)
  WHERE NOT is_train AND flag = 1 GROUP BY user_id, item_id
)
SELECT t.user_id, t.item_id, t.rating, t.base, t.base + coalesce(a.b, 0) AS prediction
FROM both_sets t LEFT JOIN added a ON a.user_id = t.user_id AND a.item_id = t.item_id WHERE NOT t.is_train
