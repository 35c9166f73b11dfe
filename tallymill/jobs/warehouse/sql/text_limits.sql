-- Each table's text columns and the characters they may have.
SELECT *
FROM (VALUES
    ('amenities', ['amenid', 'amenity', 'amname'], [11, 256, 256]),
    ('customers', ['custid', 'custname', 'street', 'city', 'province', 'postalcode'], [11, 256, 256, 256, 2, 6]),
    ('paymentmethods', ['pmid', 'custid', 'card_number', 'expdate', 'mtype'], [9, 11, 20, 5, 6]),
    ('purchases', ['purchid', 'custid', 'pmid', 'amenid'], [15, 11, 9, 11])
) AS declared(table_name, names, limits)
