WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
m AS (SELECT avg(rating) AS mu, count(*) AS n FROM u)
SELECT row_number() OVER (ORDER BY movie_id)::BIGINT AS item_index, movie_id, (round((avg_rating) + 1e-9, 6) + 0.0) AS avg_rating, (round(((SELECT mu FROM m)) + 1e-9, 6) + 0.0) AS global_avg FROM (SELECT movie_id, avg(rating) AS avg_rating FROM u GROUP BY movie_id)
