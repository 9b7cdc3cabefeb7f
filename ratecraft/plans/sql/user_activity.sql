SELECT user_id, count(*) AS n FROM development GROUP BY user_id
