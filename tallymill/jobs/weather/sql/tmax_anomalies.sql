-- Each high's departure from its station's mean for that calendar month.
SELECT *, tmax::DOUBLE - normal AS anomaly
FROM (SELECT station, obs_date, tmax,
             avg(tmax::DOUBLE) OVER (PARTITION BY station, month(obs_date)) AS normal
      FROM station_tmax
      WHERE obs_date IS NOT NULL AND isfinite(tmax))
