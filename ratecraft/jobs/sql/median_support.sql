WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
c AS (SELECT movie_id, count(*) AS n FROM u GROUP BY movie_id)
SELECT count(*)::BIGINT AS n_movies, quantile_cont(n::DOUBLE, 0.5) AS median_n FROM c
