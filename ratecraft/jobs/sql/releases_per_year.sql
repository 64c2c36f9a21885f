SELECT CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year, count(*)::BIGINT AS n_titles FROM (SELECT DISTINCT title FROM dev_ratings) GROUP BY 1
