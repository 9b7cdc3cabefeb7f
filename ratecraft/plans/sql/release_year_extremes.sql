WITH by_year AS (SELECT release_year, count(*) AS n FROM development GROUP BY release_year)
SELECT * FROM (SELECT 'latest' AS side, release_year, n FROM by_year ORDER BY release_year DESC NULLS LAST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'earliest' AS side, release_year, n FROM by_year ORDER BY release_year ASC NULLS LAST LIMIT 10)
