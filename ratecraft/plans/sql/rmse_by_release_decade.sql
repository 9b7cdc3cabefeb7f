SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) = 0
            THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse
FROM lag_pred
GROUP BY 1
