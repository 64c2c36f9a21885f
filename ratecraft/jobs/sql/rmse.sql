WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u)
SELECT count(*)::BIGINT AS n, (round((sqrt(avg((m.mu - f.rating) ^ 2))) + 1e-9, 6) + 0.0) AS rmse FROM final_ratings f CROSS JOIN m WHERE f.rating IS NOT NULL AND NOT isnan(f.rating)
