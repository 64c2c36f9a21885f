SELECT movie_id, row_number() OVER (ORDER BY movie_id)::BIGINT AS item_index FROM (SELECT DISTINCT movie_id FROM dev_ratings)
