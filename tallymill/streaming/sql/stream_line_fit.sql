-- The line through all points.
-- uses: message_points
SELECT count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM message_points
