SELECT rating_id, substr(md5(concat('holdout:', CAST(rating_id AS VARCHAR))), 1, 8) < '1999999a' AS is_validation FROM dev_ratings
