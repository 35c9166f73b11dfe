-- The winning row of each purchase.
SELECT *
FROM purchases
QUALIFY row_number() OVER (
    PARTITION BY purchid
    ORDER BY arrived DESC, amount DESC NULLS LAST, pdate DESC NULLS LAST,
             custid DESC NULLS LAST, pmid DESC NULLS LAST, amenid DESC NULLS LAST) = 1
