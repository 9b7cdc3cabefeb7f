SELECT user_id, item_id, rating, epoch_s FROM r
