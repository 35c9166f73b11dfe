-- The mean purchase by payment type for card holders from Ontario.
SELECT mtype, (round(sum(amount * 100) / count(amount)) / 100)::DECIMAL(7, 2) AS avg_amount
FROM paymentmethods method
JOIN customers owner ON owner.custid = method.custid
JOIN purchases USING (pmid)
WHERE province = 'ON'
GROUP BY mtype
