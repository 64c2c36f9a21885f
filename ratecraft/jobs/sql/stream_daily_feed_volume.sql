WITH e AS (SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts, received_at FROM rating_feed)
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count_if(NOT (epoch_us(received_at) > (ts + 86400) * 1000000))::BIGINT AS n_on_time, count_if(epoch_us(received_at) > (ts + 86400) * 1000000)::BIGINT AS n_late FROM e GROUP BY 1
