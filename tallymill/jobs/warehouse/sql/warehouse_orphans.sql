-- The foreign key values without a parent row.
-- uses: amenity_records
SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM (SELECT 'paymentmethods' AS table_name, 'custid' AS column_name, custid AS missing_id
      FROM paymentmethods ANTI JOIN customers USING (custid)
      UNION ALL
      SELECT 'purchases', 'custid', custid FROM purchases ANTI JOIN customers USING (custid)
      UNION ALL
      SELECT 'purchases', 'pmid', pmid FROM purchases ANTI JOIN paymentmethods USING (pmid)
      UNION ALL
      SELECT 'purchases', 'amenid', amenid FROM purchases ANTI JOIN amenity_records USING (amenid))
WHERE missing_id IS NOT NULL
GROUP BY ALL
