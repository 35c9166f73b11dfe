-- The mean purchase at sushi restaurants for metro residents and others.
-- uses: amenity_records, flagged_customers
SELECT in_metro, (round(sum(amount * 100) / count(amount)) / 100)::DECIMAL(7, 2) AS avg_amount
FROM amenity_records JOIN purchases USING (amenid) JOIN flagged_customers USING (custid)
WHERE amenity = 'restaurant' AND contains(lower(tags ->> 'cuisine'), 'sushi')
GROUP BY in_metro
ORDER BY in_metro
