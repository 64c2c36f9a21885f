SELECT min(ts) AS min_ts, max(ts) AS max_ts, make_timestamp(min(ts) * 1000000) AS first_at, make_timestamp(max(ts) * 1000000) AS last_at FROM dev_ratings
