SELECT user_id, genres FROM (SELECT DISTINCT user_id, genres FROM dev_ratings ORDER BY user_id ASC NULLS LAST, genres ASC NULLS LAST LIMIT 1500) WHERE user_id BETWEEN 1 AND 15
