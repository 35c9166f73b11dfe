-- The highs that the history lacks, at each station's latest position.
-- uses: latest_readings
WITH positions AS (
    SELECT station, latitude, longitude, elevation
    FROM station_tmax
    WHERE obs_date IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND isfinite(elevation)
    QUALIFY row_number() OVER (
        PARTITION BY station ORDER BY obs_date DESC, latitude DESC, longitude DESC, elevation DESC) = 1)
SELECT station, day AS obs_date, latitude, longitude, elevation, (obs_value / 10)::FLOAT AS tmax
FROM latest_readings reading JOIN positions USING (station)
WHERE observation = 'TMAX' AND day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM station_tmax known
                  WHERE known.station = reading.station AND known.obs_date = reading.day)
