SELECT rating_id, user_id, movie_id, rating FROM dev_ratings
