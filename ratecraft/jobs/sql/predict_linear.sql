WITH u AS (SELECT * FROM dev_ratings WHERE rating IS NOT NULL AND NOT isnan(rating)),
lr AS (SELECT avg(rating) - (CASE WHEN var_pop(ts::DOUBLE) > 0 THEN covar_pop(ts::DOUBLE, rating) / var_pop(ts::DOUBLE) ELSE 0.0 END) * avg(ts::DOUBLE) AS intercept, CASE WHEN var_pop(ts::DOUBLE) > 0 THEN covar_pop(ts::DOUBLE, rating) / var_pop(ts::DOUBLE) ELSE 0.0 END AS b_ts, count(*) AS n FROM u WHERE ts IS NOT NULL)
SELECT f.rating_id, (lr.intercept + lr.b_ts * f.ts::DOUBLE) AS prediction FROM final_ratings f CROSS JOIN lr
