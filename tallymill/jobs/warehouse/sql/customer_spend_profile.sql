-- Each buyer's purchases, total, median and most visited place.
SELECT custid, count(*) AS n_purchases, sum(amount)::DECIMAL(17, 2) AS total_amount,
       median(amount::DOUBLE) AS median_amount,
       first(amenid ORDER BY n_visits DESC, amenid) AS favourite_amenid
FROM (SELECT *, count(amenid) OVER (PARTITION BY custid, amenid) AS n_visits
      FROM purchases
      WHERE custid IS NOT NULL AND amount IS NOT NULL)
GROUP BY custid
