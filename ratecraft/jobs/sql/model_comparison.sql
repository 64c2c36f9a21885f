WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
q AS (SELECT quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qs FROM u),
s AS (SELECT u.*, 1
      + CASE WHEN qs[2] > qs[1] AND qs[2] < qs[5] AND qs[2] < u.rating THEN 1 ELSE 0 END
      + CASE WHEN qs[3] > qs[1] AND qs[3] < qs[5] AND qs[3] <> qs[2] AND qs[3] < u.rating THEN 1 ELSE 0 END
      + CASE WHEN qs[4] > qs[1] AND qs[4] < qs[5] AND qs[4] <> qs[3] AND qs[4] < u.rating THEN 1 ELSE 0 END AS stratum,
      md5(concat('42:', CAST(u.rating_id AS VARCHAR))) AS h FROM u CROSS JOIN q),
d AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, rating_id) AS rn, count(*) OVER (PARTITION BY stratum) AS sz FROM s),
sp AS (SELECT *, rn <= ceil(0.5 * sz) AS is_test FROM d),
tr AS (SELECT * FROM sp WHERE NOT is_test),
te AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY rating_id) AS rk FROM sp WHERE is_test) WHERE rk <= (SELECT count(*) FROM tr)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM tr),
m1_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
m1_e1 AS (SELECT movie_id, n, raw AS eff FROM m1_e1_0),
m1_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(m1_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN m1_e1 ON x.movie_id IS NOT DISTINCT FROM m1_e1.movie_id GROUP BY x.user_id),
m1_e2 AS (SELECT user_id, n, raw AS eff FROM m1_e2_0),
m2_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
m2_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM m2_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM m2_e1_0),
m2_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(m2_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN m2_e1 ON x.movie_id IS NOT DISTINCT FROM m2_e1.movie_id GROUP BY x.user_id),
m2_e2 AS (SELECT user_id, n, raw AS eff FROM m2_e2_0),
m3_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
m3_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM m3_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM m3_e1_0),
m3_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(m3_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN m3_e1 ON x.movie_id IS NOT DISTINCT FROM m3_e1.movie_id GROUP BY x.user_id),
m3_e2 AS (SELECT user_id, n, raw AS eff FROM m3_e2_0),
m3_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(m3_e1.eff, 0.0) + coalesce(m3_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN m3_e1 ON x.movie_id IS NOT DISTINCT FROM m3_e1.movie_id LEFT JOIN m3_e2 ON x.user_id IS NOT DISTINCT FROM m3_e2.user_id GROUP BY x.genres, x.user_id),
m3_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM m3_e3_0),
m4_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
m4_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM m4_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM m4_e1_0),
m4_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(m4_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN m4_e1 ON x.movie_id IS NOT DISTINCT FROM m4_e1.movie_id GROUP BY x.user_id),
m4_e2 AS (SELECT user_id, n, raw AS eff FROM m4_e2_0),
m4_e3_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu) - (coalesce(m4_e1.eff, 0.0) + coalesce(m4_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN m4_e1 ON x.movie_id IS NOT DISTINCT FROM m4_e1.movie_id LEFT JOIN m4_e2 ON x.user_id IS NOT DISTINCT FROM m4_e2.user_id GROUP BY x.genres),
m4_e3 AS (SELECT genres, n, raw AS eff FROM m4_e3_0),
sc AS (SELECT sqrt(avg((m.mu + coalesce(m1_e1.eff, 0.0) + coalesce(m1_e2.eff, 0.0) - t.rating) ^ 2)) AS r_m1, sqrt(avg((m.mu + coalesce(m2_e1.eff, 0.0) + coalesce(m2_e2.eff, 0.0) - t.rating) ^ 2)) AS r_m2, sqrt(avg((m.mu + coalesce(m3_e1.eff, 0.0) + coalesce(m3_e2.eff, 0.0) + coalesce(m3_e3.eff, 0.0) - t.rating) ^ 2)) AS r_m3, sqrt(avg((m.mu + coalesce(m4_e1.eff, 0.0) + coalesce(m4_e2.eff, 0.0) + coalesce(m4_e3.eff, 0.0) - t.rating) ^ 2)) AS r_m4 FROM te t CROSS JOIN m LEFT JOIN m1_e1 ON t.movie_id IS NOT DISTINCT FROM m1_e1.movie_id LEFT JOIN m1_e2 ON t.user_id IS NOT DISTINCT FROM m1_e2.user_id LEFT JOIN m2_e1 ON t.movie_id IS NOT DISTINCT FROM m2_e1.movie_id LEFT JOIN m2_e2 ON t.user_id IS NOT DISTINCT FROM m2_e2.user_id LEFT JOIN m3_e1 ON t.movie_id IS NOT DISTINCT FROM m3_e1.movie_id LEFT JOIN m3_e2 ON t.user_id IS NOT DISTINCT FROM m3_e2.user_id LEFT JOIN m3_e3 ON t.genres IS NOT DISTINCT FROM m3_e3.genres AND t.user_id IS NOT DISTINCT FROM m3_e3.user_id LEFT JOIN m4_e1 ON t.movie_id IS NOT DISTINCT FROM m4_e1.movie_id LEFT JOIN m4_e2 ON t.user_id IS NOT DISTINCT FROM m4_e2.user_id LEFT JOIN m4_e3 ON t.genres IS NOT DISTINCT FROM m4_e3.genres),
r AS (SELECT 1 AS model, r_m1 AS rmse FROM sc UNION ALL SELECT 2 AS model, r_m2 AS rmse FROM sc UNION ALL SELECT 3 AS model, r_m3 AS rmse FROM sc UNION ALL SELECT 4 AS model, r_m4 AS rmse FROM sc)
SELECT model::INTEGER AS model, (round((rmse) + 1e-9, 6) + 0.0) AS rmse, row_number() OVER (ORDER BY rmse, model) = 1 AS is_best FROM r
