-- Each vote's colour as hue, saturation and value.
-- uses: channel_shares
SELECT r, g, b, word, hue - floor(hue) AS h, CASE WHEN d = 0 THEN 0 ELSE d / v END AS s, v
FROM (SELECT *, CASE WHEN d = 0 THEN 0
                     WHEN r > greatest(g, b) THEN (shares[2] - shares[3]) / d
                     WHEN g > b THEN 2 + (shares[3] - shares[1]) / d
                     ELSE 4 + (shares[1] - shares[2]) / d END / 6 AS hue
      FROM (SELECT *, list_max(shares) AS v, list_max(shares) - list_min(shares) AS d FROM channel_shares))
