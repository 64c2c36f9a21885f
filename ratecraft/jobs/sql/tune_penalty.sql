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
f0_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f0_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f0_e1_0) THEN 0.5e0 ELSE 1.0e0 END AS eff FROM f0_e1_0),
f0_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f0_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f0_e1 ON x.movie_id IS NOT DISTINCT FROM f0_e1.movie_id GROUP BY x.user_id),
f0_e2 AS (SELECT user_id, n, raw AS eff FROM f0_e2_0),
f1_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f1_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f1_e1_0) THEN 0.55e0 ELSE 1.0e0 END AS eff FROM f1_e1_0),
f1_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f1_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f1_e1 ON x.movie_id IS NOT DISTINCT FROM f1_e1.movie_id GROUP BY x.user_id),
f1_e2 AS (SELECT user_id, n, raw AS eff FROM f1_e2_0),
f2_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f2_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f2_e1_0) THEN 0.6e0 ELSE 1.0e0 END AS eff FROM f2_e1_0),
f2_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f2_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f2_e1 ON x.movie_id IS NOT DISTINCT FROM f2_e1.movie_id GROUP BY x.user_id),
f2_e2 AS (SELECT user_id, n, raw AS eff FROM f2_e2_0),
f3_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f3_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f3_e1_0) THEN 0.65e0 ELSE 1.0e0 END AS eff FROM f3_e1_0),
f3_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f3_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f3_e1 ON x.movie_id IS NOT DISTINCT FROM f3_e1.movie_id GROUP BY x.user_id),
f3_e2 AS (SELECT user_id, n, raw AS eff FROM f3_e2_0),
f4_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f4_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f4_e1_0) THEN 0.7e0 ELSE 1.0e0 END AS eff FROM f4_e1_0),
f4_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f4_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f4_e1 ON x.movie_id IS NOT DISTINCT FROM f4_e1.movie_id GROUP BY x.user_id),
f4_e2 AS (SELECT user_id, n, raw AS eff FROM f4_e2_0),
f5_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f5_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f5_e1_0) THEN 0.75e0 ELSE 1.0e0 END AS eff FROM f5_e1_0),
f5_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f5_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f5_e1 ON x.movie_id IS NOT DISTINCT FROM f5_e1.movie_id GROUP BY x.user_id),
f5_e2 AS (SELECT user_id, n, raw AS eff FROM f5_e2_0),
f6_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f6_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f6_e1_0) THEN 0.8e0 ELSE 1.0e0 END AS eff FROM f6_e1_0),
f6_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f6_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f6_e1 ON x.movie_id IS NOT DISTINCT FROM f6_e1.movie_id GROUP BY x.user_id),
f6_e2 AS (SELECT user_id, n, raw AS eff FROM f6_e2_0),
f7_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f7_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f7_e1_0) THEN 0.85e0 ELSE 1.0e0 END AS eff FROM f7_e1_0),
f7_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f7_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f7_e1 ON x.movie_id IS NOT DISTINCT FROM f7_e1.movie_id GROUP BY x.user_id),
f7_e2 AS (SELECT user_id, n, raw AS eff FROM f7_e2_0),
f8_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f8_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f8_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM f8_e1_0),
f8_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f8_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f8_e1 ON x.movie_id IS NOT DISTINCT FROM f8_e1.movie_id GROUP BY x.user_id),
f8_e2 AS (SELECT user_id, n, raw AS eff FROM f8_e2_0),
f9_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f9_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f9_e1_0) THEN 0.95e0 ELSE 1.0e0 END AS eff FROM f9_e1_0),
f9_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f9_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f9_e1 ON x.movie_id IS NOT DISTINCT FROM f9_e1.movie_id GROUP BY x.user_id),
f9_e2 AS (SELECT user_id, n, raw AS eff FROM f9_e2_0),
f10_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
f10_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM f10_e1_0) THEN 1.0e0 ELSE 1.0e0 END AS eff FROM f10_e1_0),
f10_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(f10_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN f10_e1 ON x.movie_id IS NOT DISTINCT FROM f10_e1.movie_id GROUP BY x.user_id),
f10_e2 AS (SELECT user_id, n, raw AS eff FROM f10_e2_0),
sc AS (SELECT sqrt(avg((m.mu + coalesce(f0_e1.eff, 0.0) + coalesce(f0_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f0, sqrt(avg((m.mu + coalesce(f1_e1.eff, 0.0) + coalesce(f1_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f1, sqrt(avg((m.mu + coalesce(f2_e1.eff, 0.0) + coalesce(f2_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f2, sqrt(avg((m.mu + coalesce(f3_e1.eff, 0.0) + coalesce(f3_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f3, sqrt(avg((m.mu + coalesce(f4_e1.eff, 0.0) + coalesce(f4_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f4, sqrt(avg((m.mu + coalesce(f5_e1.eff, 0.0) + coalesce(f5_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f5, sqrt(avg((m.mu + coalesce(f6_e1.eff, 0.0) + coalesce(f6_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f6, sqrt(avg((m.mu + coalesce(f7_e1.eff, 0.0) + coalesce(f7_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f7, sqrt(avg((m.mu + coalesce(f8_e1.eff, 0.0) + coalesce(f8_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f8, sqrt(avg((m.mu + coalesce(f9_e1.eff, 0.0) + coalesce(f9_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f9, sqrt(avg((m.mu + coalesce(f10_e1.eff, 0.0) + coalesce(f10_e2.eff, 0.0) - t.rating) ^ 2)) AS r_f10 FROM te t CROSS JOIN m LEFT JOIN f0_e1 ON t.movie_id IS NOT DISTINCT FROM f0_e1.movie_id LEFT JOIN f0_e2 ON t.user_id IS NOT DISTINCT FROM f0_e2.user_id LEFT JOIN f1_e1 ON t.movie_id IS NOT DISTINCT FROM f1_e1.movie_id LEFT JOIN f1_e2 ON t.user_id IS NOT DISTINCT FROM f1_e2.user_id LEFT JOIN f2_e1 ON t.movie_id IS NOT DISTINCT FROM f2_e1.movie_id LEFT JOIN f2_e2 ON t.user_id IS NOT DISTINCT FROM f2_e2.user_id LEFT JOIN f3_e1 ON t.movie_id IS NOT DISTINCT FROM f3_e1.movie_id LEFT JOIN f3_e2 ON t.user_id IS NOT DISTINCT FROM f3_e2.user_id LEFT JOIN f4_e1 ON t.movie_id IS NOT DISTINCT FROM f4_e1.movie_id LEFT JOIN f4_e2 ON t.user_id IS NOT DISTINCT FROM f4_e2.user_id LEFT JOIN f5_e1 ON t.movie_id IS NOT DISTINCT FROM f5_e1.movie_id LEFT JOIN f5_e2 ON t.user_id IS NOT DISTINCT FROM f5_e2.user_id LEFT JOIN f6_e1 ON t.movie_id IS NOT DISTINCT FROM f6_e1.movie_id LEFT JOIN f6_e2 ON t.user_id IS NOT DISTINCT FROM f6_e2.user_id LEFT JOIN f7_e1 ON t.movie_id IS NOT DISTINCT FROM f7_e1.movie_id LEFT JOIN f7_e2 ON t.user_id IS NOT DISTINCT FROM f7_e2.user_id LEFT JOIN f8_e1 ON t.movie_id IS NOT DISTINCT FROM f8_e1.movie_id LEFT JOIN f8_e2 ON t.user_id IS NOT DISTINCT FROM f8_e2.user_id LEFT JOIN f9_e1 ON t.movie_id IS NOT DISTINCT FROM f9_e1.movie_id LEFT JOIN f9_e2 ON t.user_id IS NOT DISTINCT FROM f9_e2.user_id LEFT JOIN f10_e1 ON t.movie_id IS NOT DISTINCT FROM f10_e1.movie_id LEFT JOIN f10_e2 ON t.user_id IS NOT DISTINCT FROM f10_e2.user_id),
r AS (SELECT 0.5e0 AS factor, r_f0 AS rmse FROM sc UNION ALL SELECT 0.55e0 AS factor, r_f1 AS rmse FROM sc UNION ALL SELECT 0.6e0 AS factor, r_f2 AS rmse FROM sc UNION ALL SELECT 0.65e0 AS factor, r_f3 AS rmse FROM sc UNION ALL SELECT 0.7e0 AS factor, r_f4 AS rmse FROM sc UNION ALL SELECT 0.75e0 AS factor, r_f5 AS rmse FROM sc UNION ALL SELECT 0.8e0 AS factor, r_f6 AS rmse FROM sc UNION ALL SELECT 0.85e0 AS factor, r_f7 AS rmse FROM sc UNION ALL SELECT 0.9e0 AS factor, r_f8 AS rmse FROM sc UNION ALL SELECT 0.95e0 AS factor, r_f9 AS rmse FROM sc UNION ALL SELECT 1.0e0 AS factor, r_f10 AS rmse FROM sc)
SELECT factor, (round((rmse) + 1e-9, 6) + 0.0) AS rmse, row_number() OVER (ORDER BY rmse, factor DESC) = 1 AS is_best FROM r
