WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
top AS (SELECT movie_id FROM dev_ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1)
SELECT year(make_timestamp(ts * 1000000))::INTEGER AS rating_year, count(*)::BIGINT AS n, (round((avg(rating)) + 1e-9, 6) + 0.0) AS avg_rating FROM u WHERE movie_id = (SELECT movie_id FROM top) GROUP BY 1
