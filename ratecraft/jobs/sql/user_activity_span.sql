WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND user_id IS NOT NULL),
per_user AS (SELECT user_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
                    count(DISTINCT date_trunc('month', CAST(make_timestamp(ts * 1000000) AS DATE))) AS active_months
             FROM u GROUP BY user_id)
SELECT user_id, n::BIGINT AS n, first_ts, last_ts, (round((last_ts - first_ts) / 86400.0 + 1e-9, 6) + 0.0) AS span_days,
       active_months::BIGINT AS active_months, (round(n / active_months + 1e-9, 6) + 0.0) AS per_active_month
FROM per_user
