SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts, timezone('UTC', received_at) AS received_at FROM rating_feed
