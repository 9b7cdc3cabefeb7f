SELECT CAST(row_number() OVER (ORDER BY n DESC, title ASC NULLS LAST) AS INTEGER) AS rank, title, n, mean_rating
FROM (SELECT title, count(*) AS n, avg(rating) AS mean_rating FROM development GROUP BY title)
ORDER BY n DESC, title ASC NULLS LAST LIMIT 10
