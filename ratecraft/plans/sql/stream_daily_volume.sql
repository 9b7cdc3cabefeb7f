SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, count(*) AS n, avg(rating) AS mean_rating
FROM parsed WHERE reason IS NULL GROUP BY ALL
