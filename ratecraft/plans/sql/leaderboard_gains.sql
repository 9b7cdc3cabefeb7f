WITH residuals AS (
  SELECT t.*, t.rating - mu - i.b_item - u.b_user - l.b_lag AS res
  FROM train t CROSS JOIN mu JOIN b_item i USING (item_id) JOIN b_user u USING (user_id)
  JOIN b_lag l ON t.review_lag IS NOT DISTINCT FROM l.review_lag
),
train_flags AS (
  UNPIVOT (SELECT res, noGenre, Action, Adventure, Animation, Children, Comedy, Crime, Documentary, Drama, Fantasy, FilmNoir, Horror, IMAX, Musical, Mystery, Romance, SciFi, Thriller, War, Western FROM residuals)
  ON COLUMNS(* EXCLUDE (res)) INTO NAME flag_name VALUE flag
),
tag AS (SELECT flag_name, avg(res) AS b_tag FROM train_flags WHERE flag = 1 GROUP BY flag_name),
test_flags AS (
  UNPIVOT (SELECT user_id, item_id, noGenre, Action, Adventure, Animation, Children, Comedy, Crime, Documentary, Drama, Fantasy, FilmNoir, Horror, IMAX, Musical, Mystery, Romance, SciFi, Thriller, War, Western FROM test)
  ON COLUMNS(* EXCLUDE (user_id, item_id)) INTO NAME flag_name VALUE flag
),
tag_sum AS (
  SELECT user_id, item_id, CASE WHEN count(*) = count(b_tag) THEN sum(b_tag) END AS b
  FROM test_flags LEFT JOIN tag USING (flag_name) WHERE flag = 1 GROUP BY user_id, item_id
),
flagged AS (SELECT DISTINCT user_id, item_id FROM test_flags WHERE flag = 1),
scores AS (
  SELECT t.user_id, t.rating, [mu, mu + i.b_item, mu + i.b_item + u.b_user, mu + i.b_item + u.b_user + l.b_lag,
    mu + i.b_item + u.b_user + CASE WHEN f.user_id IS NULL THEN 0 ELSE s.b END, mu + ri.b + ru.b + rl.b] AS p
  FROM test t CROSS JOIN mu LEFT JOIN best ON true
  LEFT JOIN b_item i ON i.item_id = t.item_id
  LEFT JOIN b_user u ON u.user_id = t.user_id
  LEFT JOIN b_lag l ON l.review_lag IS NOT DISTINCT FROM t.review_lag
  LEFT JOIN flagged f ON f.user_id = t.user_id AND f.item_id = t.item_id
  LEFT JOIN tag_sum s ON s.user_id = t.user_id AND s.item_id = t.item_id
  LEFT JOIN sw_item ri ON ri.item_id = t.item_id AND ri.lam = best.lam
  LEFT JOIN sw_user ru ON ru.user_id = t.user_id AND ru.lam = best.lam
  LEFT JOIN sw_lag rl ON rl.review_lag IS NOT DISTINCT FROM t.review_lag AND rl.lam = best.lam
),
pairs AS (SELECT a.i AS step, b.i AS other_step FROM range(1, 7) a(i) JOIN range(1, 7) b(i) ON a.i < b.i),
drops AS (
  SELECT step, other_step, user_id, power(rating - p[step], 2) - power(rating - p[other_step], 2) AS d FROM scores CROSS JOIN pairs
),
gains AS (SELECT step, other_step, count(d) AS n, avg(d) AS gain FROM drops GROUP BY step, other_step),
users AS (
  SELECT step, other_step, user_id, sum(d - gain) AS total FROM drops JOIN gains USING (step, other_step)
  WHERE d IS NOT NULL GROUP BY step, other_step, user_id
)
SELECT CAST(step AS INT) AS step, CAST(other_step AS INT) AS other_step, any_value(n) AS n, count(user_id) AS n_users,
       round(any_value(gain), 9) AS gain, round(sqrt(sum(total * total)) / any_value(n), 9) AS std_error
FROM gains LEFT JOIN users USING (step, other_step) GROUP BY step, other_step
