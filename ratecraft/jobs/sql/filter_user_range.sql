SELECT rating_id, user_id, movie_id, rating, ts, title, genres FROM dev_ratings WHERE user_id BETWEEN 1 AND 15
