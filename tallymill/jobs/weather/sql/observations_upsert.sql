-- The winning row of each station, date and kind.
SELECT *
FROM observations
QUALIFY row_number() OVER (
    PARTITION BY station, obs_date, observation
    ORDER BY arrived DESC, obs_value DESC NULLS LAST, qflag DESC NULLS LAST,
             mflag DESC NULLS LAST, sflag DESC NULLS LAST, obstime DESC NULLS LAST) = 1
