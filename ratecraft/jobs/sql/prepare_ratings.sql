SELECT rating_id, user_id, movie_id, rating, make_timestamp(ts * 1000000) AS rated_at, year(make_timestamp(ts * 1000000))::INTEGER AS rating_year, CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year, title, genres FROM dev_ratings
