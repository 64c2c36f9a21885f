SELECT row_number() OVER (ORDER BY n DESC, movie_id)::BIGINT AS position, movie_id, n FROM (SELECT movie_id, count(*)::BIGINT AS n FROM dev_ratings GROUP BY movie_id)
