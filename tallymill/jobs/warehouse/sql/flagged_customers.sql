-- Every customer row with whether it lies in the metro area.
SELECT *, coalesce(left(postalcode, 3) IN ('V5D', 'V5F', 'V6D', 'V6Q', 'V7U'), false)::INTEGER AS in_metro
FROM customers
