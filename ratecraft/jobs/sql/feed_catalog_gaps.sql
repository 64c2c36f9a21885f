WITH e AS (SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts, received_at FROM rating_feed),
km AS (SELECT DISTINCT movie_id FROM movies),
ku AS (SELECT DISTINCT user_id FROM dev_ratings WHERE user_id IS NOT NULL)
SELECT CAST(make_timestamp(e.ts * 1000000) AS DATE) AS day, count(*)::BIGINT AS n_events,
       count_if(km.movie_id IS NULL)::BIGINT AS n_unknown_movie, count_if(ku.user_id IS NULL)::BIGINT AS n_unknown_user
FROM e LEFT JOIN km ON e.movie_id = km.movie_id LEFT JOIN ku ON e.user_id = ku.user_id
GROUP BY 1 ORDER BY 1
