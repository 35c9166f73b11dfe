-- Every purchase with its province, payment type and kind of place.
-- uses: amenity_records
SELECT purchid, pdate, amount,
       (SELECT min(province) FROM customers WHERE custid = purchase.custid) AS province,
       (SELECT min(mtype) FROM paymentmethods WHERE pmid = purchase.pmid) AS mtype,
       (SELECT min(amenity) FROM amenity_records WHERE amenid = purchase.amenid) AS amenity
FROM purchases purchase
