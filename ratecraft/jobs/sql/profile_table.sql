SELECT p.position::INTEGER AS position, p.column_name, p.data_type, (SELECT count(*) FROM dev_ratings)::BIGINT AS n_rows FROM (VALUES (1, 'rating_id', 'bigint'), (2, 'user_id', 'bigint'), (3, 'movie_id', 'bigint'), (4, 'rating', 'double'), (5, 'ts', 'bigint'), (6, 'title', 'string'), (7, 'genres', 'string')) AS p(position, column_name, data_type)
