SELECT tag, count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) = 0
            THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse
FROM (SELECT rating, prediction,
             unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS tag
      FROM lag_pred)
GROUP BY tag
