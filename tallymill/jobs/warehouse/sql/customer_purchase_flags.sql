-- Whether each customer has a method, a purchase and a refund.
SELECT custid,
       EXISTS (SELECT 1 FROM paymentmethods WHERE custid = known.custid)::INTEGER AS has_method,
       EXISTS (SELECT 1 FROM purchases WHERE custid = known.custid)::INTEGER AS has_purchase,
       EXISTS (SELECT 1 FROM purchases WHERE custid = known.custid AND amount < 0)::INTEGER AS has_refund
FROM (SELECT DISTINCT custid FROM customers) known
