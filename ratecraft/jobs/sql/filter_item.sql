WITH top AS (SELECT movie_id FROM dev_ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1)
SELECT rating_id, user_id, movie_id, rating, ts, title, genres FROM dev_ratings WHERE movie_id = (SELECT movie_id FROM top)
