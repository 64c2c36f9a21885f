WITH e AS (SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts, received_at FROM rating_feed),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn FROM e) WHERE rn = 1 AND action <> 'delete')
SELECT movie_id, count(*)::BIGINT AS n_current, (round((avg(rating)) + 1e-9, 6) + 0.0) AS avg_rating FROM cur GROUP BY movie_id
