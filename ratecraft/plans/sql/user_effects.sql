SELECT user_id, n, b_user FROM b_user
