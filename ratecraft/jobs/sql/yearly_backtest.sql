WITH u AS (SELECT *, year(make_timestamp(ts * 1000000)) AS y FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
years AS (SELECT DISTINCT y AS fit FROM u WHERE y > (SELECT min(y) FROM u)),
-- Every rating once for each later year.
x AS (SELECT fit, u.* FROM u JOIN years ON u.y < fit),
m AS (SELECT fit, avg(rating) AS mu, count(*) AS n FROM x GROUP BY fit),
i0 AS (SELECT fit, movie_id, count(*) AS n, avg(rating - mu) AS raw FROM x JOIN m USING (fit) GROUP BY fit, movie_id),
i AS (SELECT fit, movie_id, raw * CASE WHEN n < quantile_cont(n::DOUBLE, 0.5) OVER (PARTITION BY fit) THEN 0.9e0 ELSE 1.0e0 END AS b_i FROM i0),
b AS (SELECT x.fit, x.user_id, avg(rating - mu - b_i) AS b_u FROM x JOIN m USING (fit) JOIN i ON i.fit = x.fit AND i.movie_id IS NOT DISTINCT FROM x.movie_id GROUP BY x.fit, x.user_id),
g AS (SELECT x.fit, x.genres, x.user_id, avg(rating - mu - b_i - b_u) / 10.0e0 AS b_gu FROM x JOIN m USING (fit) JOIN i ON i.fit = x.fit AND i.movie_id IS NOT DISTINCT FROM x.movie_id
      JOIN b ON b.fit = x.fit AND b.user_id IS NOT DISTINCT FROM x.user_id GROUP BY x.fit, x.genres, x.user_id),
t AS (SELECT m.fit, m.n, rating - mu AS left_mean, rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0) - coalesce(b_gu, 0) AS left_model
      FROM u JOIN m ON m.fit = u.y LEFT JOIN i ON i.fit = m.fit AND i.movie_id IS NOT DISTINCT FROM u.movie_id LEFT JOIN b ON b.fit = m.fit AND b.user_id IS NOT DISTINCT FROM u.user_id
      LEFT JOIN g ON g.fit = m.fit AND g.genres IS NOT DISTINCT FROM u.genres AND g.user_id IS NOT DISTINCT FROM u.user_id)
SELECT fit::INTEGER AS rating_year, n AS n_train, count(*) AS n_test, round(sqrt(avg(left_mean ^ 2)) + 1e-9, 6) + 0.0 AS rmse_mean, round(sqrt(avg(left_model ^ 2)) + 1e-9, 6) + 0.0 AS rmse FROM t GROUP BY fit, n
