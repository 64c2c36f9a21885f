WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT count(*)::BIGINT AS n_ratings, (count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_movies, (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_users, (SELECT (round((avg(rating)) + 1e-9, 6) + 0.0) FROM u) AS avg_rating, make_timestamp(min(ts) * 1000000) AS first_at, make_timestamp(max(ts) * 1000000) AS last_at, (max(ts) - min(ts))::BIGINT AS span_seconds, (count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_genre_sets FROM dev_ratings
