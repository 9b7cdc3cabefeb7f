SELECT review_lag, n, b_lag FROM b_lag
