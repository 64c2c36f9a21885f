WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u),
fit_e1_0 AS (SELECT x.movie_id, count(*) AS n, avg((x.rating - m.mu)) AS raw FROM u x CROSS JOIN m GROUP BY x.movie_id),
fit_e1 AS (SELECT movie_id, n, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM fit_e1_0) THEN 0.9e0 ELSE 1.0e0 END AS eff FROM fit_e1_0),
fit_e2_0 AS (SELECT x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id GROUP BY x.user_id),
fit_e2 AS (SELECT user_id, n, raw AS eff FROM fit_e2_0),
fit_e3_0 AS (SELECT x.genres, x.user_id, count(*) AS n, avg((x.rating - m.mu) - (coalesce(fit_e1.eff, 0.0) + coalesce(fit_e2.eff, 0.0))) AS raw FROM u x CROSS JOIN m LEFT JOIN fit_e1 ON x.movie_id IS NOT DISTINCT FROM fit_e1.movie_id LEFT JOIN fit_e2 ON x.user_id IS NOT DISTINCT FROM fit_e2.user_id GROUP BY x.genres, x.user_id),
fit_e3 AS (SELECT genres, user_id, n, raw / 10.0e0 AS eff FROM fit_e3_0),
cand AS (SELECT e.movie_id, e.eff AS b_i, mv.genres FROM fit_e1 e LEFT JOIN movies mv ON e.movie_id = mv.movie_id ORDER BY e.n DESC, e.movie_id LIMIT 100),
people AS (SELECT DISTINCT user_id FROM final_ratings WHERE user_id IS NOT NULL),
rated AS (SELECT DISTINCT user_id, movie_id FROM dev_ratings WHERE user_id IS NOT NULL),
scored AS (SELECT p.user_id, c.movie_id, m.mu + c.b_i + coalesce(bu.eff, 0.0) + coalesce(bg.eff, 0.0) AS prediction
      FROM people p CROSS JOIN cand c CROSS JOIN m
      LEFT JOIN fit_e2 bu ON p.user_id = bu.user_id
      LEFT JOIN fit_e3 bg ON p.user_id = bg.user_id AND c.genres = bg.genres
      WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = p.user_id AND r.movie_id = c.movie_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS rank FROM scored)
SELECT user_id, rank::INTEGER AS rank, movie_id, (round((prediction) + 1e-9, 6) + 0.0) AS prediction FROM ranked WHERE rank <= 10
