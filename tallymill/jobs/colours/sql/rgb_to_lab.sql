-- Each vote's colour in CIE Lab.
-- uses: channel_shares
WITH linear AS (
    SELECT *, [CASE WHEN s > 0.04045 THEN pow((s + 0.055) / 1.055, 2.4) ELSE s / 12.92 END FOR s IN shares] AS c
    FROM channel_shares),
xyz AS (
    SELECT *, [(0.412453 * c[1] + 0.357580 * c[2] + 0.180423 * c[3]) / 0.95047,
               0.212671 * c[1] + 0.715160 * c[2] + 0.072169 * c[3],
               (0.019334 * c[1] + 0.119193 * c[2] + 0.950227 * c[3]) / 1.08883] AS ratios
    FROM linear),
curved AS (
    SELECT *, [CASE WHEN t > 0.008856 THEN cbrt(t) ELSE 7.787 * t + 16 / 116 END FOR t IN ratios] AS f
    FROM xyz)
SELECT r, g, b, word, 116 * f[2] - 16 AS lab_l, 500 * (f[1] - f[2]) AS lab_a, 200 * (f[2] - f[3]) AS lab_b
FROM curved
