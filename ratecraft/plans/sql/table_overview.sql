SELECT CAST(position AS INTEGER) AS position, column_name, data_type, (SELECT count(*) FROM f) AS n_rows
FROM (VALUES (1, 'user_id', 'bigint'), (2, 'item_id', 'bigint'), (3, 'rating', 'double'),
             (4, 'rated_at', 'timestamp_ntz'), (5, 'title', 'string'), (6, 'genres', 'string'),
             (7, 'release_year', 'int'), (8, 'review_lag', 'int'),
             (9, 'noGenre', 'int'), (10, 'Action', 'int'), (11, 'Adventure', 'int'),
             (12, 'Animation', 'int'), (13, 'Children', 'int'), (14, 'Comedy', 'int'),
             (15, 'Crime', 'int'), (16, 'Documentary', 'int'), (17, 'Drama', 'int'),
             (18, 'Fantasy', 'int'), (19, 'FilmNoir', 'int'), (20, 'Horror', 'int'),
             (21, 'IMAX', 'int'), (22, 'Musical', 'int'), (23, 'Mystery', 'int'),
             (24, 'Romance', 'int'), (25, 'SciFi', 'int'), (26, 'Thriller', 'int'),
             (27, 'War', 'int'), (28, 'Western', 'int')) v(position, column_name, data_type)
