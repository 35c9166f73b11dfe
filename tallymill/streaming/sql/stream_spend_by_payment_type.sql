-- The purchases and spending per day and payment type.
SELECT pdate, mtype, count(*) AS n_purchases, sum(amount)::DECIMAL(17, 2) AS total_amount
FROM purchases
LEFT JOIN (SELECT pmid, min(mtype) AS mtype FROM paymentmethods GROUP BY pmid) USING (pmid)
GROUP BY ALL
