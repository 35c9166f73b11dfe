-- Each day's rows and amounts.
SELECT pdate, count(*) AS n_rows, count(amount) AS n_amounts, sum(amount)::DECIMAL(17, 2) AS total_amount
FROM purchases
GROUP BY pdate
