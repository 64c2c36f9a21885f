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
s0_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s0_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s0_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s0_e1_0),
s1_e1_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.user_id),
s1_e1 AS (SELECT user_id, n, raw AS eff FROM s1_e1_0),
s2_e1_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.genres),
s2_e1 AS (SELECT genres, n, raw AS eff FROM s2_e1_0),
s3_e1_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.genres, x.user_id),
s3_e1 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s3_e1_0),
s4_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s4_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s4_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s4_e1_0),
s4_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s4_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s4_e1 ON x.movie_id IS NOT DISTINCT FROM s4_e1.movie_id GROUP BY x.user_id),
s4_e2 AS (SELECT user_id, n, raw AS eff FROM s4_e2_0),
s5_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s5_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s5_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s5_e1_0),
s5_e2_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s5_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s5_e1 ON x.movie_id IS NOT DISTINCT FROM s5_e1.movie_id GROUP BY x.genres),
s5_e2 AS (SELECT genres, n, raw AS eff FROM s5_e2_0),
s6_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s6_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s6_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s6_e1_0),
s6_e2_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s6_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s6_e1 ON x.movie_id IS NOT DISTINCT FROM s6_e1.movie_id GROUP BY x.genres, x.user_id),
s6_e2 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s6_e2_0),
s7_e1_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.user_id),
s7_e1 AS (SELECT user_id, n, raw AS eff FROM s7_e1_0),
s7_e2_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s7_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s7_e1 ON x.user_id IS NOT DISTINCT FROM s7_e1.user_id GROUP BY x.genres),
s7_e2 AS (SELECT genres, n, raw AS eff FROM s7_e2_0),
s8_e1_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.user_id),
s8_e1 AS (SELECT user_id, n, raw AS eff FROM s8_e1_0),
s8_e2_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s8_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s8_e1 ON x.user_id IS NOT DISTINCT FROM s8_e1.user_id GROUP BY x.genres, x.user_id),
s8_e2 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s8_e2_0),
s9_e1_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.genres),
s9_e1 AS (SELECT genres, n, raw AS eff FROM s9_e1_0),
s9_e2_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s9_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s9_e1 ON x.genres IS NOT DISTINCT FROM s9_e1.genres GROUP BY x.genres, x.user_id),
s9_e2 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s9_e2_0),
s10_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s10_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s10_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s10_e1_0),
s10_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s10_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s10_e1 ON x.movie_id IS NOT DISTINCT FROM s10_e1.movie_id GROUP BY x.user_id),
s10_e2 AS (SELECT user_id, n, raw AS eff FROM s10_e2_0),
s10_e3_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s10_e1.eff, 0.0) + coalesce(s10_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s10_e1 ON x.movie_id IS NOT DISTINCT FROM s10_e1.movie_id LEFT JOIN s10_e2 ON x.user_id IS NOT DISTINCT FROM s10_e2.user_id GROUP BY x.genres),
s10_e3 AS (SELECT genres, n, raw AS eff FROM s10_e3_0),
s11_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s11_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s11_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s11_e1_0),
s11_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s11_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s11_e1 ON x.movie_id IS NOT DISTINCT FROM s11_e1.movie_id GROUP BY x.user_id),
s11_e2 AS (SELECT user_id, n, raw AS eff FROM s11_e2_0),
s11_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s11_e1.eff, 0.0) + coalesce(s11_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s11_e1 ON x.movie_id IS NOT DISTINCT FROM s11_e1.movie_id LEFT JOIN s11_e2 ON x.user_id IS NOT DISTINCT FROM s11_e2.user_id GROUP BY x.genres, x.user_id),
s11_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s11_e3_0),
s12_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s12_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s12_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s12_e1_0),
s12_e2_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s12_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s12_e1 ON x.movie_id IS NOT DISTINCT FROM s12_e1.movie_id GROUP BY x.genres),
s12_e2 AS (SELECT genres, n, raw AS eff FROM s12_e2_0),
s12_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s12_e1.eff, 0.0) + coalesce(s12_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s12_e1 ON x.movie_id IS NOT DISTINCT FROM s12_e1.movie_id LEFT JOIN s12_e2 ON x.genres IS NOT DISTINCT FROM s12_e2.genres GROUP BY x.genres, x.user_id),
s12_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s12_e3_0),
s13_e1_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.user_id),
s13_e1 AS (SELECT user_id, n, raw AS eff FROM s13_e1_0),
s13_e2_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s13_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s13_e1 ON x.user_id IS NOT DISTINCT FROM s13_e1.user_id GROUP BY x.genres),
s13_e2 AS (SELECT genres, n, raw AS eff FROM s13_e2_0),
s13_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s13_e1.eff, 0.0) + coalesce(s13_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s13_e1 ON x.user_id IS NOT DISTINCT FROM s13_e1.user_id LEFT JOIN s13_e2 ON x.genres IS NOT DISTINCT FROM s13_e2.genres GROUP BY x.genres, x.user_id),
s13_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s13_e3_0),
s14_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
s14_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM s14_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM s14_e1_0),
s14_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s14_e1.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s14_e1 ON x.movie_id IS NOT DISTINCT FROM s14_e1.movie_id GROUP BY x.user_id),
s14_e2 AS (SELECT user_id, n, raw AS eff FROM s14_e2_0),
s14_e3_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s14_e1.eff, 0.0) + coalesce(s14_e2.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s14_e1 ON x.movie_id IS NOT DISTINCT FROM s14_e1.movie_id LEFT JOIN s14_e2 ON x.user_id IS NOT DISTINCT FROM s14_e2.user_id GROUP BY x.genres),
s14_e3 AS (SELECT genres, n, raw AS eff FROM s14_e3_0),
s14_e4_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(s14_e1.eff, 0.0) + coalesce(s14_e2.eff, 0.0) + coalesce(s14_e3.eff, 0.0))) AS raw FROM tr x CROSS JOIN m LEFT JOIN s14_e1 ON x.movie_id IS NOT DISTINCT FROM s14_e1.movie_id LEFT JOIN s14_e2 ON x.user_id IS NOT DISTINCT FROM s14_e2.user_id LEFT JOIN s14_e3 ON x.genres IS NOT DISTINCT FROM s14_e3.genres GROUP BY x.genres, x.user_id),
s14_e4 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM s14_e4_0),
sc AS (SELECT sqrt(avg((m.mu + coalesce(s0_e1.eff, 0.0) - t.rating) ^ 2)) AS r_s0, sqrt(avg((m.mu + coalesce(s1_e1.eff, 0.0) - t.rating) ^ 2)) AS r_s1, sqrt(avg((m.mu + coalesce(s2_e1.eff, 0.0) - t.rating) ^ 2)) AS r_s2, sqrt(avg((m.mu + coalesce(s3_e1.eff, 0.0) - t.rating) ^ 2)) AS r_s3, sqrt(avg((m.mu + coalesce(s4_e1.eff, 0.0) + coalesce(s4_e2.eff, 0.0) - t.rating) ^ 2)) AS r_s4, sqrt(avg((m.mu + coalesce(s5_e1.eff, 0.0) + coalesce(s5_e2.eff, 0.0) - t.rating) ^ 2)) AS r_s5, sqrt(avg((m.mu + coalesce(s6_e1.eff, 0.0) + coalesce(s6_e2.eff, 0.0) - t.rating) ^ 2)) AS r_s6, sqrt(avg((m.mu + coalesce(s7_e1.eff, 0.0) + coalesce(s7_e2.eff, 0.0) - t.rating) ^ 2)) AS r_s7, sqrt(avg((m.mu + coalesce(s8_e1.eff, 0.0) + coalesce(s8_e2.eff, 0.0) - t.rating) ^ 2)) AS r_s8, sqrt(avg((m.mu + coalesce(s9_e1.eff, 0.0) + coalesce(s9_e2.eff, 0.0) - t.rating) ^ 2)) AS r_s9, sqrt(avg((m.mu + coalesce(s10_e1.eff, 0.0) + coalesce(s10_e2.eff, 0.0) + coalesce(s10_e3.eff, 0.0) - t.rating) ^ 2)) AS r_s10, sqrt(avg((m.mu + coalesce(s11_e1.eff, 0.0) + coalesce(s11_e2.eff, 0.0) + coalesce(s11_e3.eff, 0.0) - t.rating) ^ 2)) AS r_s11, sqrt(avg((m.mu + coalesce(s12_e1.eff, 0.0) + coalesce(s12_e2.eff, 0.0) + coalesce(s12_e3.eff, 0.0) - t.rating) ^ 2)) AS r_s12, sqrt(avg((m.mu + coalesce(s13_e1.eff, 0.0) + coalesce(s13_e2.eff, 0.0) + coalesce(s13_e3.eff, 0.0) - t.rating) ^ 2)) AS r_s13, sqrt(avg((m.mu + coalesce(s14_e1.eff, 0.0) + coalesce(s14_e2.eff, 0.0) + coalesce(s14_e3.eff, 0.0) + coalesce(s14_e4.eff, 0.0) - t.rating) ^ 2)) AS r_s14 FROM te t CROSS JOIN m LEFT JOIN s0_e1 ON t.movie_id IS NOT DISTINCT FROM s0_e1.movie_id LEFT JOIN s1_e1 ON t.user_id IS NOT DISTINCT FROM s1_e1.user_id LEFT JOIN s2_e1 ON t.genres IS NOT DISTINCT FROM s2_e1.genres LEFT JOIN s3_e1 ON t.genres IS NOT DISTINCT FROM s3_e1.genres AND t.user_id IS NOT DISTINCT FROM s3_e1.user_id LEFT JOIN s4_e1 ON t.movie_id IS NOT DISTINCT FROM s4_e1.movie_id LEFT JOIN s4_e2 ON t.user_id IS NOT DISTINCT FROM s4_e2.user_id LEFT JOIN s5_e1 ON t.movie_id IS NOT DISTINCT FROM s5_e1.movie_id LEFT JOIN s5_e2 ON t.genres IS NOT DISTINCT FROM s5_e2.genres LEFT JOIN s6_e1 ON t.movie_id IS NOT DISTINCT FROM s6_e1.movie_id LEFT JOIN s6_e2 ON t.genres IS NOT DISTINCT FROM s6_e2.genres AND t.user_id IS NOT DISTINCT FROM s6_e2.user_id LEFT JOIN s7_e1 ON t.user_id IS NOT DISTINCT FROM s7_e1.user_id LEFT JOIN s7_e2 ON t.genres IS NOT DISTINCT FROM s7_e2.genres LEFT JOIN s8_e1 ON t.user_id IS NOT DISTINCT FROM s8_e1.user_id LEFT JOIN s8_e2 ON t.genres IS NOT DISTINCT FROM s8_e2.genres AND t.user_id IS NOT DISTINCT FROM s8_e2.user_id LEFT JOIN s9_e1 ON t.genres IS NOT DISTINCT FROM s9_e1.genres LEFT JOIN s9_e2 ON t.genres IS NOT DISTINCT FROM s9_e2.genres AND t.user_id IS NOT DISTINCT FROM s9_e2.user_id LEFT JOIN s10_e1 ON t.movie_id IS NOT DISTINCT FROM s10_e1.movie_id LEFT JOIN s10_e2 ON t.user_id IS NOT DISTINCT FROM s10_e2.user_id LEFT JOIN s10_e3 ON t.genres IS NOT DISTINCT FROM s10_e3.genres LEFT JOIN s11_e1 ON t.movie_id IS NOT DISTINCT FROM s11_e1.movie_id LEFT JOIN s11_e2 ON t.user_id IS NOT DISTINCT FROM s11_e2.user_id LEFT JOIN s11_e3 ON t.genres IS NOT DISTINCT FROM s11_e3.genres AND t.user_id IS NOT DISTINCT FROM s11_e3.user_id LEFT JOIN s12_e1 ON t.movie_id IS NOT DISTINCT FROM s12_e1.movie_id LEFT JOIN s12_e2 ON t.genres IS NOT DISTINCT FROM s12_e2.genres LEFT JOIN s12_e3 ON t.genres IS NOT DISTINCT FROM s12_e3.genres AND t.user_id IS NOT DISTINCT FROM s12_e3.user_id LEFT JOIN s13_e1 ON t.user_id IS NOT DISTINCT FROM s13_e1.user_id LEFT JOIN s13_e2 ON t.genres IS NOT DISTINCT FROM s13_e2.genres LEFT JOIN s13_e3 ON t.genres IS NOT DISTINCT FROM s13_e3.genres AND t.user_id IS NOT DISTINCT FROM s13_e3.user_id LEFT JOIN s14_e1 ON t.movie_id IS NOT DISTINCT FROM s14_e1.movie_id LEFT JOIN s14_e2 ON t.user_id IS NOT DISTINCT FROM s14_e2.user_id LEFT JOIN s14_e3 ON t.genres IS NOT DISTINCT FROM s14_e3.genres LEFT JOIN s14_e4 ON t.genres IS NOT DISTINCT FROM s14_e4.genres AND t.user_id IS NOT DISTINCT FROM s14_e4.user_id),
r AS (SELECT 'item_penalized' AS stages, r_s0 AS rmse FROM sc UNION ALL SELECT 'user' AS stages, r_s1 AS rmse FROM sc UNION ALL SELECT 'genres' AS stages, r_s2 AS rmse FROM sc UNION ALL SELECT 'genres_user' AS stages, r_s3 AS rmse FROM sc UNION ALL SELECT 'item_penalized+user' AS stages, r_s4 AS rmse FROM sc UNION ALL SELECT 'item_penalized+genres' AS stages, r_s5 AS rmse FROM sc UNION ALL SELECT 'item_penalized+genres_user' AS stages, r_s6 AS rmse FROM sc UNION ALL SELECT 'user+genres' AS stages, r_s7 AS rmse FROM sc UNION ALL SELECT 'user+genres_user' AS stages, r_s8 AS rmse FROM sc UNION ALL SELECT 'genres+genres_user' AS stages, r_s9 AS rmse FROM sc UNION ALL SELECT 'item_penalized+user+genres' AS stages, r_s10 AS rmse FROM sc UNION ALL SELECT 'item_penalized+user+genres_user' AS stages, r_s11 AS rmse FROM sc UNION ALL SELECT 'item_penalized+genres+genres_user' AS stages, r_s12 AS rmse FROM sc UNION ALL SELECT 'user+genres+genres_user' AS stages, r_s13 AS rmse FROM sc UNION ALL SELECT 'item_penalized+user+genres+genres_user' AS stages, r_s14 AS rmse FROM sc)
SELECT stages, (round((rmse) + 1e-9, 6) + 0.0) AS rmse, row_number() OVER (ORDER BY rmse, stages)::INTEGER AS rank FROM r
