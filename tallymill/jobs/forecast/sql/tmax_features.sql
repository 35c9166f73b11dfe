-- Every row paired with every row of its station's previous day.
SELECT later.*, dayofyear(later.obs_date)::INTEGER AS day_of_year, earlier.tmax AS yesterday_tmax
FROM station_tmax later
JOIN station_tmax earlier ON earlier.station = later.station AND earlier.obs_date + 1 = later.obs_date
