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
w0_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
w0_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM w0_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM w0_e1_0),
w0_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w0_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w0_e1 ON x.movie_id IS NOT DISTINCT FROM w0_e1.movie_id GROUP BY x.user_id),
w0_e2 AS (SELECT user_id, n, raw AS eff FROM w0_e2_0),
w0_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w0_e1.eff, 0.0) + coalesce(w0_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w0_e1 ON x.movie_id IS NOT DISTINCT FROM w0_e1.movie_id LEFT JOIN w0_e2 ON x.user_id IS NOT DISTINCT FROM w0_e2.user_id GROUP BY x.genres, x.user_id),
w0_e3 AS (SELECT genres, user_id, n, raw AS eff FROM w0_e3_0),
w1_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
w1_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM w1_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM w1_e1_0),
w1_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w1_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w1_e1 ON x.movie_id IS NOT DISTINCT FROM w1_e1.movie_id GROUP BY x.user_id),
w1_e2 AS (SELECT user_id, n, raw AS eff FROM w1_e2_0),
w1_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w1_e1.eff, 0.0) + coalesce(w1_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w1_e1 ON x.movie_id IS NOT DISTINCT FROM w1_e1.movie_id LEFT JOIN w1_e2 ON x.user_id IS NOT DISTINCT FROM w1_e2.user_id GROUP BY x.genres, x.user_id),
w1_e3 AS (SELECT genres, user_id, n, raw / 2.0e0 AS eff FROM w1_e3_0),
w2_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
w2_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM w2_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM w2_e1_0),
w2_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w2_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w2_e1 ON x.movie_id IS NOT DISTINCT FROM w2_e1.movie_id GROUP BY x.user_id),
w2_e2 AS (SELECT user_id, n, raw AS eff FROM w2_e2_0),
w2_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w2_e1.eff, 0.0) + coalesce(w2_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w2_e1 ON x.movie_id IS NOT DISTINCT FROM w2_e1.movie_id LEFT JOIN w2_e2 ON x.user_id IS NOT DISTINCT FROM w2_e2.user_id GROUP BY x.genres, x.user_id),
w2_e3 AS (SELECT genres, user_id, n, raw / 5.0e0 AS eff FROM w2_e3_0),
w3_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
w3_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM w3_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM w3_e1_0),
w3_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w3_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w3_e1 ON x.movie_id IS NOT DISTINCT FROM w3_e1.movie_id GROUP BY x.user_id),
w3_e2 AS (SELECT user_id, n, raw AS eff FROM w3_e2_0),
w3_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w3_e1.eff, 0.0) + coalesce(w3_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w3_e1 ON x.movie_id IS NOT DISTINCT FROM w3_e1.movie_id LEFT JOIN w3_e2 ON x.user_id IS NOT DISTINCT FROM w3_e2.user_id GROUP BY x.genres, x.user_id),
w3_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM w3_e3_0),
w4_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
w4_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM w4_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM w4_e1_0),
w4_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w4_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w4_e1 ON x.movie_id IS NOT DISTINCT FROM w4_e1.movie_id GROUP BY x.user_id),
w4_e2 AS (SELECT user_id, n, raw AS eff FROM w4_e2_0),
w4_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w4_e1.eff, 0.0) + coalesce(w4_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w4_e1 ON x.movie_id IS NOT DISTINCT FROM w4_e1.movie_id LEFT JOIN w4_e2 ON x.user_id IS NOT DISTINCT FROM w4_e2.user_id GROUP BY x.genres, x.user_id),
w4_e3 AS (SELECT genres, user_id, n, raw / 20.0e0 AS eff FROM w4_e3_0),
w5_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
w5_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM w5_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM w5_e1_0),
w5_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w5_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w5_e1 ON x.movie_id IS NOT DISTINCT FROM w5_e1.movie_id GROUP BY x.user_id),
w5_e2 AS (SELECT user_id, n, raw AS eff FROM w5_e2_0),
w5_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w5_e1.eff, 0.0) + coalesce(w5_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w5_e1 ON x.movie_id IS NOT DISTINCT FROM w5_e1.movie_id LEFT JOIN w5_e2 ON x.user_id IS NOT DISTINCT FROM w5_e2.user_id GROUP BY x.genres, x.user_id),
w5_e3 AS (SELECT genres, user_id, n, raw / 50.0e0 AS eff FROM w5_e3_0),
w6_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
w6_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM w6_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM w6_e1_0),
w6_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w6_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w6_e1 ON x.movie_id IS NOT DISTINCT FROM w6_e1.movie_id GROUP BY x.user_id),
w6_e2 AS (SELECT user_id, n, raw AS eff FROM w6_e2_0),
w6_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(w6_e1.eff, 0.0) + coalesce(w6_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN w6_e1 ON x.movie_id IS NOT DISTINCT FROM w6_e1.movie_id LEFT JOIN w6_e2 ON x.user_id IS NOT DISTINCT FROM w6_e2.user_id GROUP BY x.genres, x.user_id),
w6_e3 AS (SELECT genres, user_id, n, raw / 100.0e0 AS eff FROM w6_e3_0),
sc AS (SELECT sqrt(avg((m.mu + coalesce(w0_e1.eff, 0.0) + coalesce(w0_e2.eff, 0.0) + coalesce(w0_e3.eff, 0.0) - t.rating) ^ 2)) AS r_w0, sqrt(avg((m.mu + coalesce(w1_e1.eff, 0.0) + coalesce(w1_e2.eff, 0.0) + coalesce(w1_e3.eff, 0.0) - t.rating) ^ 2)) AS r_w1, sqrt(avg((m.mu + coalesce(w2_e1.eff, 0.0) + coalesce(w2_e2.eff, 0.0) + coalesce(w2_e3.eff, 0.0) - t.rating) ^ 2)) AS r_w2, sqrt(avg((m.mu + coalesce(w3_e1.eff, 0.0) + coalesce(w3_e2.eff, 0.0) + coalesce(w3_e3.eff, 0.0) - t.rating) ^ 2)) AS r_w3, sqrt(avg((m.mu + coalesce(w4_e1.eff, 0.0) + coalesce(w4_e2.eff, 0.0) + coalesce(w4_e3.eff, 0.0) - t.rating) ^ 2)) AS r_w4, sqrt(avg((m.mu + coalesce(w5_e1.eff, 0.0) + coalesce(w5_e2.eff, 0.0) + coalesce(w5_e3.eff, 0.0) - t.rating) ^ 2)) AS r_w5, sqrt(avg((m.mu + coalesce(w6_e1.eff, 0.0) + coalesce(w6_e2.eff, 0.0) + coalesce(w6_e3.eff, 0.0) - t.rating) ^ 2)) AS r_w6 FROM te t CROSS JOIN m LEFT JOIN w0_e1 ON t.movie_id IS NOT DISTINCT FROM w0_e1.movie_id LEFT JOIN w0_e2 ON t.user_id IS NOT DISTINCT FROM w0_e2.user_id LEFT JOIN w0_e3 ON t.genres IS NOT DISTINCT FROM w0_e3.genres AND t.user_id IS NOT DISTINCT FROM w0_e3.user_id LEFT JOIN w1_e1 ON t.movie_id IS NOT DISTINCT FROM w1_e1.movie_id LEFT JOIN w1_e2 ON t.user_id IS NOT DISTINCT FROM w1_e2.user_id LEFT JOIN w1_e3 ON t.genres IS NOT DISTINCT FROM w1_e3.genres AND t.user_id IS NOT DISTINCT FROM w1_e3.user_id LEFT JOIN w2_e1 ON t.movie_id IS NOT DISTINCT FROM w2_e1.movie_id LEFT JOIN w2_e2 ON t.user_id IS NOT DISTINCT FROM w2_e2.user_id LEFT JOIN w2_e3 ON t.genres IS NOT DISTINCT FROM w2_e3.genres AND t.user_id IS NOT DISTINCT FROM w2_e3.user_id LEFT JOIN w3_e1 ON t.movie_id IS NOT DISTINCT FROM w3_e1.movie_id LEFT JOIN w3_e2 ON t.user_id IS NOT DISTINCT FROM w3_e2.user_id LEFT JOIN w3_e3 ON t.genres IS NOT DISTINCT FROM w3_e3.genres AND t.user_id IS NOT DISTINCT FROM w3_e3.user_id LEFT JOIN w4_e1 ON t.movie_id IS NOT DISTINCT FROM w4_e1.movie_id LEFT JOIN w4_e2 ON t.user_id IS NOT DISTINCT FROM w4_e2.user_id LEFT JOIN w4_e3 ON t.genres IS NOT DISTINCT FROM w4_e3.genres AND t.user_id IS NOT DISTINCT FROM w4_e3.user_id LEFT JOIN w5_e1 ON t.movie_id IS NOT DISTINCT FROM w5_e1.movie_id LEFT JOIN w5_e2 ON t.user_id IS NOT DISTINCT FROM w5_e2.user_id LEFT JOIN w5_e3 ON t.genres IS NOT DISTINCT FROM w5_e3.genres AND t.user_id IS NOT DISTINCT FROM w5_e3.user_id LEFT JOIN w6_e1 ON t.movie_id IS NOT DISTINCT FROM w6_e1.movie_id LEFT JOIN w6_e2 ON t.user_id IS NOT DISTINCT FROM w6_e2.user_id LEFT JOIN w6_e3 ON t.genres IS NOT DISTINCT FROM w6_e3.genres AND t.user_id IS NOT DISTINCT FROM w6_e3.user_id),
r AS (SELECT 1.0e0 AS divisor, r_w0 AS rmse FROM sc UNION ALL SELECT 2.0e0 AS divisor, r_w1 AS rmse FROM sc UNION ALL SELECT 5.0e0 AS divisor, r_w2 AS rmse FROM sc UNION ALL SELECT 10.0e0 AS divisor, r_w3 AS rmse FROM sc UNION ALL SELECT 20.0e0 AS divisor, r_w4 AS rmse FROM sc UNION ALL SELECT 50.0e0 AS divisor, r_w5 AS rmse FROM sc UNION ALL SELECT 100.0e0 AS divisor, r_w6 AS rmse FROM sc)
SELECT divisor, (round((rmse) + 1e-9, 6) + 0.0) AS rmse, row_number() OVER (ORDER BY rmse, divisor) = 1 AS is_best FROM r
