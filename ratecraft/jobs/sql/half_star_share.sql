WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT year(make_timestamp(ts * 1000000))::INTEGER AS rating_year, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE (rating * 2) % 2 = 1)::BIGINT AS n_half,
       (round((count(*) FILTER (WHERE (rating * 2) % 2 = 1))::DOUBLE / count(*) + 1e-9, 6) + 0.0) AS half_share
FROM u GROUP BY 1 ORDER BY 1
