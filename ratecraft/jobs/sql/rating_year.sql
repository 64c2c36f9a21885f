SELECT rating_id, year(make_timestamp(ts * 1000000))::INTEGER AS rating_year FROM dev_ratings
