SELECT user_id, item_id,
       CAST(1 + ('0x' || substr(md5('17:' || user_id || ':' || item_id), 1, 8))::UBIGINT % 10 AS INTEGER) AS fold
FROM development
