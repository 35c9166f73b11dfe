-- Each station's temperatures and precipitation by month.
-- uses: latest_readings
SELECT station, left(obs_date, 6) AS month, count(DISTINCT day) AS n_days,
       avg(obs_value) FILTER (observation = 'TMAX') / 10 AS mean_tmax,
       max(obs_value) FILTER (observation = 'TMAX') / 10 AS highest,
       avg(obs_value) FILTER (observation = 'TMIN') / 10 AS mean_tmin,
       min(obs_value) FILTER (observation = 'TMIN') / 10 AS lowest,
       sum(obs_value) FILTER (observation = 'PRCP') / 10 AS total_prcp
FROM latest_readings
WHERE day IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY ALL
