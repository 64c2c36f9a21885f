WITH e AS (SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts, received_at FROM rating_feed)
SELECT movie_id, count_if(action = 'rate')::BIGINT AS n_rate, count_if(action = 'update')::BIGINT AS n_update, count_if(action = 'delete')::BIGINT AS n_delete, count(*)::BIGINT AS n_events FROM e GROUP BY movie_id
