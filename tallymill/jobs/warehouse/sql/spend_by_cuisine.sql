-- The spending at the restaurants of each cuisine.
-- uses: amenity_records
SELECT cuisine, count(DISTINCT amenid) AS n_places, count(*) AS n_purchases,
       sum(amount)::DECIMAL(17, 2) AS total_amount
FROM (SELECT DISTINCT amenid, lower(trim(unnest(string_split(tags ->> 'cuisine', ';')), ' ')) AS cuisine
      FROM amenity_records
      WHERE amenity = 'restaurant')
JOIN purchases USING (amenid)
WHERE cuisine <> '' AND amount IS NOT NULL
GROUP BY cuisine
