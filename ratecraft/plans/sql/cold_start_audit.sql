SELECT user_id, item_id, rating,
       user_id NOT IN (SELECT user_id FROM h1_kept) AS unseen_user,
       item_id NOT IN (SELECT item_id FROM h1_kept) AS unseen_item
FROM h1_flag
WHERE is_holdout
  AND NOT (user_id IN (SELECT user_id FROM h1_kept) AND item_id IN (SELECT item_id FROM h1_kept))
