-- Whether each customer row lies in the metro area.
-- uses: flagged_customers
SELECT custid, in_metro FROM flagged_customers
