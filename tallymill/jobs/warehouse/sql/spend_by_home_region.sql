-- Count, mean and median of the purchases by where the buyer lives.
-- uses: flagged_customers
SELECT in_metro AS from_metro,
       coalesce(province = 'BC' AND in_metro = 0, false)::INTEGER AS from_bc_non_metro,
       count(amount) AS n,
       (round(sum(amount * 100) / count(amount)) / 100)::DECIMAL(7, 2) AS average,
       median(amount::DOUBLE) AS median
FROM flagged_customers JOIN purchases USING (custid)
GROUP BY ALL
