SELECT rating_id, issue FROM (
  SELECT d.rating_id, CASE
      WHEN mv.movie_id IS NULL THEN 'unknown_movie'
      WHEN d.title IS DISTINCT FROM mv.title THEN 'title_differs'
      WHEN d.genres IS DISTINCT FROM mv.genres THEN 'genres_differs'
    END AS issue
  FROM dev_ratings d LEFT JOIN movies mv ON d.movie_id = mv.movie_id)
WHERE issue IS NOT NULL
