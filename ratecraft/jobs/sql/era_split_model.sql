WITH b AS (SELECT min(ts) AS start FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND (rating * 2) % 2 = 1),
uA AS (SELECT d.* FROM dev_ratings d CROSS JOIN b WHERE d.rating IS NOT NULL AND NOT isnan(d.rating) AND (b.start IS NULL OR d.ts < b.start)),
mA AS (SELECT avg(rating) AS mu, count(*) AS n FROM uA),
fitA_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - mA.mu)) AS raw FROM uA x CROSS JOIN mA GROUP BY x.movie_id),
fitA_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM fitA_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM fitA_e1_0),
fitA_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - mA.mu) - (coalesce(fitA_e1.eff, 0.0))) AS raw FROM uA x CROSS JOIN mA LEFT JOIN fitA_e1 ON x.movie_id IS NOT DISTINCT FROM fitA_e1.movie_id GROUP BY x.user_id),
fitA_e2 AS (SELECT user_id, n, raw AS eff FROM fitA_e2_0),
fitA_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - mA.mu) - (coalesce(fitA_e1.eff, 0.0) + coalesce(fitA_e2.eff, 0.0))) AS raw FROM uA x CROSS JOIN mA LEFT JOIN fitA_e1 ON x.movie_id IS NOT DISTINCT FROM fitA_e1.movie_id LEFT JOIN fitA_e2 ON x.user_id IS NOT DISTINCT FROM fitA_e2.user_id GROUP BY x.genres, x.user_id),
fitA_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM fitA_e3_0),
scoredA AS (SELECT 'whole_star' AS era, f.rating - (mA.mu + coalesce(fitA_e1.eff, 0.0) + coalesce(fitA_e2.eff, 0.0) + coalesce(fitA_e3.eff, 0.0)) AS res FROM final_ratings f CROSS JOIN b CROSS JOIN mA LEFT JOIN fitA_e1 ON f.movie_id IS NOT DISTINCT FROM fitA_e1.movie_id LEFT JOIN fitA_e2 ON f.user_id IS NOT DISTINCT FROM fitA_e2.user_id LEFT JOIN fitA_e3 ON f.genres IS NOT DISTINCT FROM fitA_e3.genres AND f.user_id IS NOT DISTINCT FROM fitA_e3.user_id WHERE f.rating IS NOT NULL AND NOT isnan(f.rating) AND (b.start IS NULL OR f.ts < b.start)),
uB AS (SELECT d.* FROM dev_ratings d CROSS JOIN b WHERE d.rating IS NOT NULL AND NOT isnan(d.rating) AND d.ts >= b.start),
mB AS (SELECT avg(rating) AS mu, count(*) AS n FROM uB),
fitB_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - mB.mu)) AS raw FROM uB x CROSS JOIN mB GROUP BY x.movie_id),
fitB_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM fitB_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM fitB_e1_0),
fitB_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - mB.mu) - (coalesce(fitB_e1.eff, 0.0))) AS raw FROM uB x CROSS JOIN mB LEFT JOIN fitB_e1 ON x.movie_id IS NOT DISTINCT FROM fitB_e1.movie_id GROUP BY x.user_id),
fitB_e2 AS (SELECT user_id, n, raw AS eff FROM fitB_e2_0),
fitB_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - mB.mu) - (coalesce(fitB_e1.eff, 0.0) + coalesce(fitB_e2.eff, 0.0))) AS raw FROM uB x CROSS JOIN mB LEFT JOIN fitB_e1 ON x.movie_id IS NOT DISTINCT FROM fitB_e1.movie_id LEFT JOIN fitB_e2 ON x.user_id IS NOT DISTINCT FROM fitB_e2.user_id GROUP BY x.genres, x.user_id),
fitB_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM fitB_e3_0),
scoredB AS (SELECT 'half_star' AS era, f.rating - (mB.mu + coalesce(fitB_e1.eff, 0.0) + coalesce(fitB_e2.eff, 0.0) + coalesce(fitB_e3.eff, 0.0)) AS res FROM final_ratings f CROSS JOIN b CROSS JOIN mB LEFT JOIN fitB_e1 ON f.movie_id IS NOT DISTINCT FROM fitB_e1.movie_id LEFT JOIN fitB_e2 ON f.user_id IS NOT DISTINCT FROM fitB_e2.user_id LEFT JOIN fitB_e3 ON f.genres IS NOT DISTINCT FROM fitB_e3.genres AND f.user_id IS NOT DISTINCT FROM fitB_e3.user_id WHERE f.rating IS NOT NULL AND NOT isnan(f.rating) AND f.ts >= b.start),
scored AS (SELECT * FROM scoredA UNION ALL SELECT * FROM scoredB)
SELECT era, count(*)::BIGINT AS n, (round(sqrt(avg(res * res)) + 1e-9, 6) + 0.0) AS rmse FROM scored GROUP BY era
UNION ALL
SELECT 'all' AS era, count(*)::BIGINT AS n, (round(sqrt(avg(res * res)) + 1e-9, 6) + 0.0) AS rmse FROM scored
