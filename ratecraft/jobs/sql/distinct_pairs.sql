SELECT DISTINCT user_id, genres FROM dev_ratings
