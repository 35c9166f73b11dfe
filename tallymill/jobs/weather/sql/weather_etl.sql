-- Canada's checked daily highs in degrees.
SELECT station, obs_date AS date, obs_value / 10 AS tmax
FROM observations
WHERE coalesce(qflag, '') = '' AND starts_with(station, 'CA') AND observation = 'TMAX'
