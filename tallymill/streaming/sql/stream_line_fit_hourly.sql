-- The line through each UTC hour's points.
-- uses: message_points
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM message_points
GROUP BY ALL
