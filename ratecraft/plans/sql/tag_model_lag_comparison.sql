WITH res AS (
  SELECT t.*, t.rating - mu - i.b_item - u.b_user - l.b_lag AS res
  FROM train t CROSS JOIN mu JOIN b_item i USING (item_id) JOIN b_user u USING (user_id)
  JOIN b_lag l ON t.review_lag IS NOT DISTINCT FROM l.review_lag
),
long AS (UNPIVOT (SELECT res, noGenre, Action, Adventure, Animation, Children, Comedy, Crime, Documentary, Drama, Fantasy, FilmNoir, Horror, IMAX, Musical, Mystery, Romance, SciFi, Thriller, War, Western FROM res)
         ON COLUMNS(* EXCLUDE (res)) INTO NAME flag_name VALUE flag),
tag AS (SELECT flag_name, avg(res) FILTER (WHERE flag = 1) AS b_tag FROM long GROUP BY flag_name),
tag_wide AS (SELECT (SELECT b_tag FROM tag WHERE flag_name = 'noGenre') AS noGenre, (SELECT b_tag FROM tag WHERE flag_name = 'Action') AS Action, (SELECT b_tag FROM tag WHERE flag_name = 'Adventure') AS Adventure, (SELECT b_tag FROM tag WHERE flag_name = 'Animation') AS Animation, (SELECT b_tag FROM tag WHERE flag_name = 'Children') AS Children, (SELECT b_tag FROM tag WHERE flag_name = 'Comedy') AS Comedy, (SELECT b_tag FROM tag WHERE flag_name = 'Crime') AS Crime, (SELECT b_tag FROM tag WHERE flag_name = 'Documentary') AS Documentary, (SELECT b_tag FROM tag WHERE flag_name = 'Drama') AS Drama, (SELECT b_tag FROM tag WHERE flag_name = 'Fantasy') AS Fantasy, (SELECT b_tag FROM tag WHERE flag_name = 'FilmNoir') AS FilmNoir, (SELECT b_tag FROM tag WHERE flag_name = 'Horror') AS Horror, (SELECT b_tag FROM tag WHERE flag_name = 'IMAX') AS IMAX, (SELECT b_tag FROM tag WHERE flag_name = 'Musical') AS Musical, (SELECT b_tag FROM tag WHERE flag_name = 'Mystery') AS Mystery, (SELECT b_tag FROM tag WHERE flag_name = 'Romance') AS Romance, (SELECT b_tag FROM tag WHERE flag_name = 'SciFi') AS SciFi, (SELECT b_tag FROM tag WHERE flag_name = 'Thriller') AS Thriller, (SELECT b_tag FROM tag WHERE flag_name = 'War') AS War, (SELECT b_tag FROM tag WHERE flag_name = 'Western') AS Western),
tag_pred AS (
  SELECT t.*, mu + i.b_item + u.b_user AS base, l.b_lag,
         (CASE WHEN t.noGenre = 1 THEN w.noGenre ELSE 0 END) + (CASE WHEN t.Action = 1 THEN w.Action ELSE 0 END) + (CASE WHEN t.Adventure = 1 THEN w.Adventure ELSE 0 END) + (CASE WHEN t.Animation = 1 THEN w.Animation ELSE 0 END) + (CASE WHEN t.Children = 1 THEN w.Children ELSE 0 END) + (CASE WHEN t.Comedy = 1 THEN w.Comedy ELSE 0 END) + (CASE WHEN t.Crime = 1 THEN w.Crime ELSE 0 END) + (CASE WHEN t.Documentary = 1 THEN w.Documentary ELSE 0 END) + (CASE WHEN t.Drama = 1 THEN w.Drama ELSE 0 END) + (CASE WHEN t.Fantasy = 1 THEN w.Fantasy ELSE 0 END) + (CASE WHEN t.FilmNoir = 1 THEN w.FilmNoir ELSE 0 END) + (CASE WHEN t.Horror = 1 THEN w.Horror ELSE 0 END) + (CASE WHEN t.IMAX = 1 THEN w.IMAX ELSE 0 END) + (CASE WHEN t.Musical = 1 THEN w.Musical ELSE 0 END) + (CASE WHEN t.Mystery = 1 THEN w.Mystery ELSE 0 END) + (CASE WHEN t.Romance = 1 THEN w.Romance ELSE 0 END) + (CASE WHEN t.SciFi = 1 THEN w.SciFi ELSE 0 END) + (CASE WHEN t.Thriller = 1 THEN w.Thriller ELSE 0 END) + (CASE WHEN t.War = 1 THEN w.War ELSE 0 END) + (CASE WHEN t.Western = 1 THEN w.Western ELSE 0 END) AS tag_sum
  FROM test t CROSS JOIN mu CROSS JOIN tag_wide w
  LEFT JOIN b_item i ON t.item_id = i.item_id
  LEFT JOIN b_user u ON t.user_id = u.user_id
  LEFT JOIN b_lag l ON t.review_lag IS NOT DISTINCT FROM l.review_lag
)
SELECT false AS include_lag, CASE WHEN count(*) FILTER (WHERE (base + tag_sum) IS NULL OR isnan(base + tag_sum)) = 0 THEN sqrt(avg(power(rating - (base + tag_sum), 2))) END AS rmse FROM tag_pred
UNION ALL
SELECT true AS include_lag, CASE WHEN count(*) FILTER (WHERE (base + tag_sum + b_lag) IS NULL OR isnan(base + tag_sum + b_lag)) = 0 THEN sqrt(avg(power(rating - (base + tag_sum + b_lag), 2))) END AS rmse FROM tag_pred
