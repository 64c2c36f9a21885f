SELECT (count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_movies, (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_users, (count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_genre_sets FROM dev_ratings
