-- Every record with five declared tags.
-- uses: amenity_records
SELECT amenid, amenity, amname, tags ->> 'cuisine' AS cuisine, tags ->> 'brand' AS brand,
       tags ->> 'opening_hours' AS opening_hours, tags ->> 'takeaway' AS takeaway,
       tags ->> 'wheelchair' AS wheelchair
FROM amenity_records
