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
e AS (SELECT x.movie_id, count(*) AS n, avg(x.rating - m.mu) AS raw FROM tr x CROSS JOIN m GROUP BY x.movie_id),
c AS (SELECT cutoff, CASE cutoff WHEN 0.25e0 THEN qs[1] WHEN 0.5e0 THEN qs[2] WHEN 0.75e0 THEN qs[3] ELSE qs[4] END AS least
      FROM (SELECT unnest([0.25e0, 0.5e0, 0.75e0, 0.9e0]) AS cutoff) CROSS JOIN (SELECT quantile_cont(n::DOUBLE, [0.25, 0.5, 0.75, 0.9]) AS qs FROM e)),
g AS (SELECT * FROM c CROSS JOIN (SELECT unnest([0.5e0, 0.7e0, 0.9e0, 1.0e0]) AS factor)),
me AS (SELECT cutoff, factor, movie_id, raw * CASE WHEN n < least THEN factor ELSE 1 END AS eff FROM e CROSS JOIN g),
ue AS (SELECT cutoff, factor, x.user_id, avg(x.rating - m.mu - me.eff) AS eff
       FROM tr x CROSS JOIN m JOIN me ON x.movie_id IS NOT DISTINCT FROM me.movie_id GROUP BY cutoff, factor, x.user_id),
r AS (SELECT g.cutoff, g.factor, sqrt(avg((m.mu + coalesce(me.eff, 0) + coalesce(ue.eff, 0) - t.rating) ^ 2)) AS rmse
      FROM te t CROSS JOIN m CROSS JOIN g
      LEFT JOIN me ON me.cutoff = g.cutoff AND me.factor = g.factor AND t.movie_id IS NOT DISTINCT FROM me.movie_id
      LEFT JOIN ue ON ue.cutoff = g.cutoff AND ue.factor = g.factor AND t.user_id IS NOT DISTINCT FROM ue.user_id
      GROUP BY g.cutoff, g.factor)
SELECT cutoff, factor, (round((rmse) + 1e-9, 6) + 0.0) AS rmse,
       row_number() OVER (ORDER BY round(rmse, 9), factor DESC, cutoff) = 1 AS is_best FROM r
