SELECT count(*)::BIGINT AS n_rows, (count_if(title = 'NA') + count_if(genres = 'NA'))::BIGINT AS n_na_text, (count_if(title IN ('', ' ')) + count_if(genres IN ('', ' ')))::BIGINT AS n_blank, (count_if(rating_id IS NULL) + count_if(user_id IS NULL) + count_if(movie_id IS NULL) + count_if(rating IS NULL) + count_if(ts IS NULL) + count_if(title IS NULL) + count_if(genres IS NULL))::BIGINT AS n_null, count_if(isnan(rating))::BIGINT AS n_nan FROM dev_ratings
