SELECT rating_id, ts, make_timestamp(ts * 1000000) AS rated_at FROM dev_ratings
