WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT count(*)::BIGINT AS n, (round((avg(rating)) + 1e-9, 6) + 0.0) AS mu FROM u
