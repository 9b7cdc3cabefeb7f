SELECT 'train' AS set, user_id, item_id, rating FROM train
UNION ALL
SELECT 'test' AS set, user_id, item_id, rating FROM test
