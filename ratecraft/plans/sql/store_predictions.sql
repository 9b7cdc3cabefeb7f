SELECT user_id, item_id, prediction FROM lag_pred
