SELECT count(*)::BIGINT AS n FROM dev_ratings
