-- The mean purchase on each of the first five days of August.
SELECT pdate, (round(sum(amount * 100) / count(amount)) / 100)::DECIMAL(7, 2) AS avg_amount
FROM purchases
WHERE month(pdate) = 8 AND day(pdate) <= 5
GROUP BY pdate
ORDER BY pdate
