WITH u0 AS (SELECT *, year(make_timestamp(ts * 1000000)) AS y FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
long AS (SELECT user_id FROM u0 GROUP BY user_id HAVING max(ts) - min(ts) > 31536000),
u AS (SELECT u0.*, CASE WHEN EXISTS (SELECT 1 FROM long WHERE long.user_id IS NOT DISTINCT FROM u0.user_id) THEN y END AS period FROM u0),
f0 AS (SELECT *, EXISTS (SELECT 1 FROM long WHERE long.user_id IS NOT DISTINCT FROM final_ratings.user_id) AS long_span FROM final_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
f AS (SELECT *, CASE WHEN long_span THEN year(make_timestamp(ts * 1000000)) END AS period FROM f0),
m AS (SELECT avg(rating) AS mu FROM u),
i0 AS (SELECT movie_id, count(*) AS n, avg(rating - mu) AS raw FROM u CROSS JOIN m GROUP BY movie_id),
i AS (SELECT movie_id, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM i0) THEN 0.9e0 ELSE 1.0e0 END AS b_i FROM i0),
r AS (SELECT u.*, rating - mu - b_i AS remainder FROM u CROSS JOIN m JOIN i ON i.movie_id IS NOT DISTINCT FROM u.movie_id),
b1 AS (SELECT user_id, avg(remainder) AS e FROM r GROUP BY user_id),
b2 AS (SELECT user_id, period, avg(remainder) AS e FROM r GROUP BY user_id, period),
g1 AS (SELECT genres, r.user_id, avg(remainder - e) / 10.0e0 AS e FROM r JOIN b1 ON b1.user_id IS NOT DISTINCT FROM r.user_id GROUP BY genres, r.user_id),
g2 AS (SELECT genres, r.user_id, avg(remainder - e) / 10.0e0 AS e FROM r JOIN b2 ON b2.user_id IS NOT DISTINCT FROM r.user_id AND b2.period IS NOT DISTINCT FROM r.period GROUP BY genres, r.user_id),
p AS (SELECT f.long_span, rating - mu - coalesce(b_i, 0) AS remainder, coalesce(b1.e, 0) + coalesce(g1.e, 0) AS base, coalesce(b2.e, 0) + coalesce(g2.e, 0) AS by_year FROM f CROSS JOIN m
      LEFT JOIN i ON i.movie_id IS NOT DISTINCT FROM f.movie_id LEFT JOIN b1 ON b1.user_id IS NOT DISTINCT FROM f.user_id
      LEFT JOIN b2 ON b2.user_id IS NOT DISTINCT FROM f.user_id AND b2.period IS NOT DISTINCT FROM f.period
      LEFT JOIN g1 ON g1.genres IS NOT DISTINCT FROM f.genres AND g1.user_id IS NOT DISTINCT FROM f.user_id
      LEFT JOIN g2 ON g2.genres IS NOT DISTINCT FROM f.genres AND g2.user_id IS NOT DISTINCT FROM f.user_id)
SELECT long_span, count(*) AS n, round(sqrt(avg((remainder - base) ^ 2)) + 1e-9, 6) + 0.0 AS rmse_base, round(sqrt(avg((remainder - by_year) ^ 2)) + 1e-9, 6) + 0.0 AS rmse_by_year FROM p GROUP BY long_span
