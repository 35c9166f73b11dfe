-- The range between each station day's latest high and low.
-- uses: latest_readings
SELECT station, obs_date, high.obs_value / 10 AS tmax, low.obs_value / 10 AS tmin,
       (high.obs_value::BIGINT - low.obs_value) / 10 AS range
FROM latest_readings high JOIN latest_readings low USING (station, obs_date)
WHERE high.observation = 'TMAX' AND low.observation = 'TMIN'
