WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu FROM u),
i0 AS (SELECT movie_id, count(*) AS n, avg(rating - mu) AS raw FROM u CROSS JOIN m GROUP BY movie_id),
i AS (SELECT movie_id, raw * CASE WHEN n < (SELECT quantile_cont(n::DOUBLE, 0.5) FROM i0) THEN 0.9e0 ELSE 1.0e0 END AS b_i FROM i0),
b AS (SELECT u.user_id, avg(rating - mu - b_i) AS b_u FROM u CROSS JOIN m JOIN i ON i.movie_id IS NOT DISTINCT FROM u.movie_id GROUP BY u.user_id),
parts AS (SELECT genres, genre AS part FROM (SELECT DISTINCT genres, unnest(string_split(genres, '|')) AS genre FROM (SELECT genres FROM u UNION SELECT genres FROM final_ratings)) JOIN genre_names USING (genre)),
l AS (SELECT u.user_id, part, rating - mu - b_i - b_u AS remainder FROM u CROSS JOIN m JOIN i ON i.movie_id IS NOT DISTINCT FROM u.movie_id JOIN b ON b.user_id IS NOT DISTINCT FROM u.user_id JOIN parts ON parts.genres = u.genres),
g AS (SELECT part, avg(remainder) AS e FROM l GROUP BY part),
gu AS (SELECT part, user_id, avg(remainder) / 10.0e0 AS e FROM l GROUP BY part, user_id),
f AS (SELECT * FROM final_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
stage AS (SELECT f.rating_id, avg(coalesce(g.e, 0)) AS genre, avg(coalesce(gu.e, 0)) AS genre_user FROM f JOIN parts ON parts.genres = f.genres
          LEFT JOIN g ON g.part = parts.part LEFT JOIN gu ON gu.part = parts.part AND gu.user_id IS NOT DISTINCT FROM f.user_id GROUP BY f.rating_id),
p AS (SELECT rating, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS base, coalesce(genre, 0) AS genre, coalesce(genre_user, 0) AS genre_user FROM f CROSS JOIN m
      LEFT JOIN i ON i.movie_id IS NOT DISTINCT FROM f.movie_id LEFT JOIN b ON b.user_id IS NOT DISTINCT FROM f.user_id LEFT JOIN stage USING (rating_id))
SELECT 'genre' AS model, count(*) AS n, round(sqrt(avg((base + genre - rating) ^ 2)) + 1e-9, 6) + 0.0 AS rmse FROM p HAVING count(*) > 0
UNION ALL
SELECT 'genre_user' AS model, count(*) AS n, round(sqrt(avg((base + genre_user - rating) ^ 2)) + 1e-9, 6) + 0.0 AS rmse FROM p HAVING count(*) > 0
