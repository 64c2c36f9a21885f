SELECT rating_id, user_id, movie_id, rating, ts, title, genres FROM dev_ratings ORDER BY rating_id LIMIT 1500
