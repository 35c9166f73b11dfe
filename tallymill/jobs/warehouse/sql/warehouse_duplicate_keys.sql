-- The key values that several rows hold.
-- uses: amenity_records
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM (SELECT 'amenities' AS table_name, amenid AS key_value, line AS version FROM amenity_records
      UNION ALL
      SELECT 'customers', custid, to_json(customers)::VARCHAR FROM customers
      UNION ALL
      SELECT 'paymentmethods', pmid, to_json(paymentmethods)::VARCHAR FROM paymentmethods
      UNION ALL
      SELECT 'purchases', purchid, json_array(custid, pmid, amenid, pdate, amount)::VARCHAR FROM purchases)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
