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
item_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
item_e1 AS (SELECT movie_id, n, raw AS eff FROM item_e1_0),
item_penalized_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
item_penalized_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM item_penalized_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM item_penalized_e1_0),
user_e1_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.user_id),
user_e1 AS (SELECT user_id, n, raw AS eff FROM user_e1_0),
genres_e1_0 AS (SELECT x.genres, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.genres),
genres_e1 AS (SELECT genres, n, raw AS eff FROM genres_e1_0),
genres_user_e1_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM tr x CROSS JOIN m GROUP BY x.genres, x.user_id),
genres_user_e1 AS (SELECT genres, user_id, n, raw AS eff FROM genres_user_e1_0),
lt AS (SELECT avg(rating) - (CASE WHEN var_pop(ts::DOUBLE) > 0 THEN covar_pop(ts::DOUBLE, rating) / var_pop(ts::DOUBLE) ELSE 0.0 END) * avg(ts::DOUBLE) AS intercept, CASE WHEN var_pop(ts::DOUBLE) > 0 THEN covar_pop(ts::DOUBLE, rating) / var_pop(ts::DOUBLE) ELSE 0.0 END AS b_ts, count(*) AS n FROM tr WHERE ts IS NOT NULL),
ltu_mom AS (SELECT count(*) AS n, avg(rating) AS my, avg(ts::DOUBLE) AS mx, avg(user_id::DOUBLE) AS mv, var_pop(ts::DOUBLE) AS sxx, var_pop(user_id::DOUBLE) AS svv, covar_pop(ts::DOUBLE, user_id::DOUBLE) AS sxv, covar_pop(ts::DOUBLE, rating) AS sxy, covar_pop(user_id::DOUBLE, rating) AS svy FROM tr WHERE ts IS NOT NULL AND user_id IS NOT NULL),
ltu_b AS (SELECT n, my, mx, mv, CASE WHEN (sxx > 0 AND svv > 0 AND (sxx * svv - sxv * sxv) > 1e-10 * sxx * svv) THEN (svv * sxy - sxv * svy) / (sxx * svv - sxv * sxv) WHEN sxx > 0 THEN sxy / sxx ELSE 0.0 END AS b_ts, CASE WHEN (sxx > 0 AND svv > 0 AND (sxx * svv - sxv * sxv) > 1e-10 * sxx * svv) THEN (sxx * svy - sxv * sxy) / (sxx * svv - sxv * sxv) WHEN sxx > 0 THEN 0.0 WHEN svv > 0 THEN svy / svv ELSE 0.0 END AS b_user_id FROM ltu_mom),
ltu AS (SELECT n, my - b_ts * mx - b_user_id * mv AS intercept, b_ts, b_user_id FROM ltu_b),
sc AS (SELECT sqrt(avg((m.mu - t.rating) ^ 2)) AS r_mean, sqrt(avg((m.mu + coalesce(item_e1.eff, 0.0) - t.rating) ^ 2)) AS r_item, sqrt(avg((m.mu + coalesce(item_penalized_e1.eff, 0.0) - t.rating) ^ 2)) AS r_item_penalized, sqrt(avg((m.mu + coalesce(user_e1.eff, 0.0) - t.rating) ^ 2)) AS r_user, sqrt(avg((m.mu + coalesce(genres_e1.eff, 0.0) - t.rating) ^ 2)) AS r_genres, sqrt(avg((m.mu + coalesce(genres_user_e1.eff, 0.0) - t.rating) ^ 2)) AS r_genres_user, sqrt(avg(((lt.intercept + lt.b_ts * t.ts::DOUBLE) - t.rating) ^ 2)) AS r_time, sqrt(avg(((ltu.intercept + ltu.b_ts * t.ts::DOUBLE + ltu.b_user_id * t.user_id::DOUBLE) - t.rating) ^ 2)) AS r_time_user FROM te t CROSS JOIN m CROSS JOIN lt CROSS JOIN ltu LEFT JOIN item_e1 ON t.movie_id IS NOT DISTINCT FROM item_e1.movie_id LEFT JOIN item_penalized_e1 ON t.movie_id IS NOT DISTINCT FROM item_penalized_e1.movie_id LEFT JOIN user_e1 ON t.user_id IS NOT DISTINCT FROM user_e1.user_id LEFT JOIN genres_e1 ON t.genres IS NOT DISTINCT FROM genres_e1.genres LEFT JOIN genres_user_e1 ON t.genres IS NOT DISTINCT FROM genres_user_e1.genres AND t.user_id IS NOT DISTINCT FROM genres_user_e1.user_id)
SELECT label, (round((rmse) + 1e-9, 6) + 0.0) AS rmse, rmse < 0.99 AS is_relevant FROM (SELECT 1 AS position, 'mean' AS label, r_mean AS rmse FROM sc UNION ALL SELECT 2 AS position, 'item' AS label, r_item AS rmse FROM sc UNION ALL SELECT 3 AS position, 'item_penalized' AS label, r_item_penalized AS rmse FROM sc UNION ALL SELECT 4 AS position, 'user' AS label, r_user AS rmse FROM sc UNION ALL SELECT 5 AS position, 'genres' AS label, r_genres AS rmse FROM sc UNION ALL SELECT 6 AS position, 'genres_user' AS label, r_genres_user AS rmse FROM sc UNION ALL SELECT 7 AS position, 'time' AS label, r_time AS rmse FROM sc UNION ALL SELECT 8 AS position, 'time_user' AS label, r_time_user AS rmse FROM sc)
