SELECT movie_id, count(*)::BIGINT AS n FROM dev_ratings GROUP BY movie_id
