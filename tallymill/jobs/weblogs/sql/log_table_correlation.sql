-- The stored table gives the same correlation as the raw lines.
-- uses: log_correlation
SELECT * FROM log_correlation
