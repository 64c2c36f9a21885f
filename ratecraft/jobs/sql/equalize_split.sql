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
te AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY rating_id) AS rk FROM sp WHERE is_test) WHERE rk <= (SELECT count(*) FROM tr))
SELECT rating_id FROM te
