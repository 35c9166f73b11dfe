-- The values of the declared text columns in every input row.
-- uses: amenity_records
SELECT 'amenities' AS table_name, [amenid, amenity, amname] AS texts FROM amenity_records
UNION ALL SELECT 'customers', [custid, custname, street, city, province, postalcode] FROM customers
UNION ALL SELECT 'paymentmethods', [pmid, custid, card_number, expdate, mtype] FROM paymentmethods
UNION ALL SELECT 'purchases', [purchid, custid, pmid, amenid] FROM purchases
