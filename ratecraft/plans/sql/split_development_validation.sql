SELECT user_id, item_id, rating, split FROM outer_split
