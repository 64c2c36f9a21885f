WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u),
c AS (SELECT movie_id, count(*) AS n, avg(u.rating - m.mu) AS effect FROM u CROSS JOIN m GROUP BY movie_id),
md AS (SELECT quantile_cont(n::DOUBLE, 0.5) AS median_n FROM c),
p AS (SELECT c.*, md.median_n, CASE WHEN n < median_n THEN 0.9e0 ELSE 1.0e0 END AS penalty FROM c CROSS JOIN md)
SELECT movie_id, n::BIGINT AS n, (round((median_n) + 1e-9, 6) + 0.0) AS median_n, (round((penalty) + 1e-9, 6) + 0.0) AS penalty FROM p
