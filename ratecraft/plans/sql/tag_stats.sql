SELECT tag, count(*) AS n, avg(rating) AS mean_rating FROM (
  SELECT rating, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS tag
  FROM development)
GROUP BY tag
