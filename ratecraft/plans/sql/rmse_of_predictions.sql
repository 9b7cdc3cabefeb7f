SELECT count(*) AS n,
       count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) AS n_missing,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) = 0
            THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse
FROM lag_pred
