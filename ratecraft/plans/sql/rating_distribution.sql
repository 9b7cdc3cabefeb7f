SELECT rating, count(*) AS n FROM development GROUP BY rating
