SELECT best.lam, best.rmse FROM (SELECT 1 AS one) t LEFT JOIN best ON true
