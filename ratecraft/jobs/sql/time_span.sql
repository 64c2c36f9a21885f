SELECT make_timestamp(min(ts) * 1000000) AS first_at, make_timestamp(max(ts) * 1000000) AS last_at, (max(ts) - min(ts))::BIGINT AS span_seconds, (round(((max(ts) - min(ts)) / 86400.0e0) + 1e-9, 6) + 0.0) AS span_days FROM dev_ratings
