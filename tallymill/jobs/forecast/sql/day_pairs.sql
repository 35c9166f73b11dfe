-- The finite highs x and y of consecutive days.
-- uses: tmax_features
SELECT station, obs_date, yesterday_tmax::DOUBLE AS x, tmax::DOUBLE AS y
FROM tmax_features
WHERE isfinite(yesterday_tmax) AND isfinite(tmax)
