SELECT rating_id, CASE
    WHEN user_id IS NULL THEN 'no_user'
    WHEN rating IS NULL OR isnan(rating) THEN 'no_rating'
    WHEN rating NOT IN (0.5e0, 1.0e0, 1.5e0, 2.0e0, 2.5e0, 3.0e0, 3.5e0, 4.0e0, 4.5e0, 5.0e0) THEN 'bad_rating'
    WHEN title = 'NA' OR genres = 'NA' THEN 'na_text'
    WHEN title = '' OR trim(title) = '' OR genres = '' OR trim(genres) = '' THEN 'blank_text'
  END AS reason
FROM dev_ratings
