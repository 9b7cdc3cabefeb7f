SELECT user_id, item_id, title, rated_at, release_year, year(rated_at) - release_year AS review_lag
FROM development WHERE year(rated_at) - release_year < 0
ORDER BY review_lag, user_id, item_id LIMIT 10
