SELECT review_lag, avg(rating) AS mean_rating, sqrt(count(*)) AS sqrt_n
FROM development WHERE review_lag IS NOT NULL GROUP BY review_lag
