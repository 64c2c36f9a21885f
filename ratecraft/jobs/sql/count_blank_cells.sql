SELECT (count_if(title IN ('', ' ')) + count_if(genres IN ('', ' ')))::BIGINT AS n_blank FROM dev_ratings
