WITH e AS (SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts, received_at FROM rating_feed),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn FROM e) WHERE rn = 1 AND action <> 'delete'),
u AS (SELECT c.user_id, c.movie_id, c.rating, mv.genres FROM cur c LEFT JOIN movies mv ON c.movie_id = mv.movie_id WHERE c.rating IS NOT NULL AND NOT isnan(c.rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u),
fit_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM u x CROSS JOIN m GROUP BY x.movie_id),
fit_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM fit_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM fit_e1_0),
fit_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id GROUP BY x.user_id),
fit_e2 AS (SELECT user_id, n, raw AS eff FROM fit_e2_0),
fit_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0) + coalesce(fit_e2.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id LEFT JOIN fit_e2 ON x.user_id IS NOT DISTINCT FROM fit_e2.user_id GROUP BY x.genres, x.user_id),
fit_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM fit_e3_0)
SELECT count(*)::BIGINT AS n, (round((sqrt(avg((m.mu + coalesce(fit_e1.eff, 0.0) + coalesce(fit_e2.eff, 0.0) + coalesce(fit_e3.eff, 0.0) - f.rating) ^ 2))) + 1e-9, 6) + 0.0) AS rmse FROM final_ratings f CROSS JOIN m LEFT JOIN fit_e1 ON f.movie_id IS NOT DISTINCT FROM fit_e1.movie_id LEFT JOIN fit_e2 ON f.user_id IS NOT DISTINCT FROM fit_e2.user_id LEFT JOIN fit_e3 ON f.genres IS NOT DISTINCT FROM fit_e3.genres AND f.user_id IS NOT DISTINCT FROM fit_e3.user_id WHERE f.rating IS NOT NULL AND NOT isnan(f.rating)
