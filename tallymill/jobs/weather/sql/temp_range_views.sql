-- Every pairing of a high with a low, beside the widest range of its day.
SELECT *, max(range) OVER (PARTITION BY date) AS max_range
FROM (SELECT obs_date AS date, station, high.obs_value AS t_max, low.obs_value AS t_min,
             (high.obs_value::BIGINT - low.obs_value) / 10 AS range
      FROM observations high JOIN observations low USING (station, obs_date)
      WHERE high.observation = 'TMAX' AND coalesce(high.qflag, '') = ''
        AND low.observation = 'TMIN' AND coalesce(low.qflag, '') = '')
