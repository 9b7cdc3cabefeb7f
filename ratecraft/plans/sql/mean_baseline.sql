SELECT (SELECT mu FROM mu) AS mu, (SELECT count(*) FROM train) AS n_train,
       sqrt(avg(power(rating - (SELECT mu FROM mu), 2))) AS rmse
FROM test
