-- Each station's line from yesterday's high to today's.
-- uses: day_pairs
SELECT station, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM day_pairs
GROUP BY station
