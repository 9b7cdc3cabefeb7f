SELECT user_id, item_id, rating, stratum, is_holdout FROM h1_flag
