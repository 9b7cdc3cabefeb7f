SELECT release_year, count(*) AS n FROM development GROUP BY release_year
