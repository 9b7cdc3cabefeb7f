WITH res AS (
  SELECT t.*, t.rating - mu - i.b_item - u.b_user - l.b_lag AS res
  FROM train t CROSS JOIN mu JOIN b_item i USING (item_id) JOIN b_user u USING (user_id)
  JOIN b_lag l ON t.review_lag IS NOT DISTINCT FROM l.review_lag
),
long AS (UNPIVOT (SELECT res, noGenre, Action, Adventure, Animation, Children, Comedy, Crime, Documentary,
                         Drama, Fantasy, FilmNoir, Horror, IMAX, Musical, Mystery, Romance, SciFi,
                         Thriller, War, Western FROM res)
         ON COLUMNS(* EXCLUDE (res)) INTO NAME flag_name VALUE flag),
per AS (SELECT flag_name, count(*) FILTER (WHERE flag = 1) AS n, avg(res) FILTER (WHERE flag = 1) AS b_tag
        FROM long GROUP BY flag_name)
SELECT v.position, v.flag_name, coalesce(per.n, 0) AS n, per.b_tag
FROM genre_vocab v LEFT JOIN per USING (flag_name)
