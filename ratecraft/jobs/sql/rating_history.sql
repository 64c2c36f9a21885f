WITH e AS (SELECT DISTINCT event_id, user_id, movie_id, action, rating, ts FROM rating_feed),
d AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, ts ORDER BY event_id DESC) = 1),
p AS (SELECT *, lead(ts) OVER (PARTITION BY user_id, movie_id ORDER BY ts) AS valid_to FROM d)
SELECT user_id, movie_id, ts AS valid_from, valid_to, rating, event_id FROM p WHERE action <> 'delete'
