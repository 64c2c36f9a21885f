WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u),
fit_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM u x CROSS JOIN m GROUP BY x.movie_id),
fit_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM fit_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM fit_e1_0),
fit_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id GROUP BY x.user_id),
fit_e2 AS (SELECT user_id, n, raw AS eff FROM fit_e2_0),
fit_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0) + coalesce(fit_e2.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id LEFT JOIN fit_e2 ON x.user_id IS NOT DISTINCT FROM fit_e2.user_id GROUP BY x.genres, x.user_id),
fit_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM fit_e3_0),
entries AS (SELECT user_id, movie_id, ts, 0 AS source, rating_id AS id, false AS removed, rating FROM u WHERE user_id IS NOT NULL
            UNION ALL SELECT user_id, movie_id, ts, 1, event_id, action = 'delete', rating FROM (SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts FROM rating_feed)
            WHERE action = 'delete' OR (rating IS NOT NULL AND NOT isnan(rating))),
latest AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, source DESC, id DESC) AS place FROM entries),
new_u AS (SELECT l.user_id, l.movie_id, l.rating, v.genres FROM latest l LEFT JOIN movies v ON v.movie_id = l.movie_id WHERE place = 1 AND NOT removed),
new_m AS (SELECT avg(rating) AS mu, count(*) AS n FROM new_u),
new_fit_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - new_m.mu)) AS raw FROM new_u x CROSS JOIN new_m GROUP BY x.movie_id),
new_fit_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM new_fit_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM new_fit_e1_0),
new_fit_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - new_m.mu) - (coalesce(new_fit_e1.eff, 0.0))) AS raw FROM new_u x CROSS JOIN new_m LEFT JOIN new_fit_e1 ON x.movie_id IS NOT DISTINCT FROM new_fit_e1.movie_id GROUP BY x.user_id),
new_fit_e2 AS (SELECT user_id, n, raw AS eff FROM new_fit_e2_0),
new_fit_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - new_m.mu) - (coalesce(new_fit_e1.eff, 0.0) + coalesce(new_fit_e2.eff, 0.0))) AS raw FROM new_u x CROSS JOIN new_m LEFT JOIN new_fit_e1 ON x.movie_id IS NOT DISTINCT FROM new_fit_e1.movie_id LEFT JOIN new_fit_e2 ON x.user_id IS NOT DISTINCT FROM new_fit_e2.user_id GROUP BY x.genres, x.user_id),
new_fit_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM new_fit_e3_0)
SELECT (SELECT count(*) FROM new_u)::BIGINT AS n_current, count(*)::BIGINT AS n,
       (round(sqrt(avg((m.mu + coalesce(fit_e1.eff, 0.0) + coalesce(fit_e2.eff, 0.0) + coalesce(fit_e3.eff, 0.0) - f.rating) ^ 2)) + 1e-9, 6) + 0.0) AS rmse_old,
       (round(sqrt(avg((new_m.mu + coalesce(new_fit_e1.eff, 0.0) + coalesce(new_fit_e2.eff, 0.0) + coalesce(new_fit_e3.eff, 0.0) - f.rating) ^ 2)) + 1e-9, 6) + 0.0) AS rmse_new
FROM final_ratings f CROSS JOIN m CROSS JOIN new_m
LEFT JOIN fit_e1 ON f.movie_id IS NOT DISTINCT FROM fit_e1.movie_id LEFT JOIN fit_e2 ON f.user_id IS NOT DISTINCT FROM fit_e2.user_id
LEFT JOIN fit_e3 ON f.genres IS NOT DISTINCT FROM fit_e3.genres AND f.user_id IS NOT DISTINCT FROM fit_e3.user_id
LEFT JOIN new_fit_e1 ON f.movie_id IS NOT DISTINCT FROM new_fit_e1.movie_id LEFT JOIN new_fit_e2 ON f.user_id IS NOT DISTINCT FROM new_fit_e2.user_id
LEFT JOIN new_fit_e3 ON f.genres IS NOT DISTINCT FROM new_fit_e3.genres AND f.user_id IS NOT DISTINCT FROM new_fit_e3.user_id
WHERE f.rating IS NOT NULL AND NOT isnan(f.rating)
