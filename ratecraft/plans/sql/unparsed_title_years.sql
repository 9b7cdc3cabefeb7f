SELECT item_id, title FROM title_feats WHERE release_year IS NULL
