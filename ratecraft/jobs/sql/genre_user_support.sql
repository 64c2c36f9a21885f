WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u),
fit_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM u x CROSS JOIN m GROUP BY x.movie_id),
fit_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM fit_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM fit_e1_0),
fit_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id GROUP BY x.user_id),
fit_e2 AS (SELECT user_id, n, raw AS eff FROM fit_e2_0),
fit_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0) + coalesce(fit_e2.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id LEFT JOIN fit_e2 ON x.user_id IS NOT DISTINCT FROM fit_e2.user_id GROUP BY x.genres, x.user_id),
fit_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM fit_e3_0)
SELECT length(n::VARCHAR)::INTEGER AS support_band, count(*)::BIGINT AS n_groups, sum(n)::BIGINT AS n,
       (round(sqrt(sum(n * eff * eff) / sum(n)) + 1e-9, 6) + 0.0) AS rms_effect
FROM fit_e3 GROUP BY 1 ORDER BY 1
