-- The latest usable reading per station, date and kind; day is null unless the date is real.
SELECT station, obs_date, observation, obs_value,
       CASE WHEN regexp_full_match(obs_date, '\d{8}')
            THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS day
FROM observations
WHERE coalesce(qflag, '') = '' AND obs_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, obs_date, observation
                           ORDER BY arrived DESC, obs_value DESC) = 1
