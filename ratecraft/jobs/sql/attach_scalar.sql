WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u)
SELECT f.rating_id, f.rating, (round((m.mu) + 1e-9, 6) + 0.0) AS mu FROM final_ratings f CROSS JOIN m
