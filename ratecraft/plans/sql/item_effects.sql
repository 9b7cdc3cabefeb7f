SELECT item_id, n, b_item FROM b_item
