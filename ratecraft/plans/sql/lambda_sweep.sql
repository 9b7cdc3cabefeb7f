SELECT lam, rmse FROM sweep
