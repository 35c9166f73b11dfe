-- The monthly errors of predicting yesterday's high.
-- uses: day_pairs
SELECT strftime(obs_date, '%Y%m') AS month, count(*) AS n, avg(abs(x - y)) AS mae,
       sqrt(avg((x - y) ** 2)) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - avg((x - y) ** 2) / var_pop(y) END AS r2
FROM day_pairs
GROUP BY ALL
