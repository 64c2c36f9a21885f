SELECT movie_id, title, CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year FROM movies
