WITH listed AS ({dedupe_businesses}),
flags AS (
    SELECT
        business_id,
        unnest(['take_out', 'garage', 'street', 'validated', 'lot', 'valet']) AS amenity,
        unnest([
            attributes.RestaurantsTakeOut, attributes.BusinessParking.garage,
            attributes.BusinessParking.street, attributes.BusinessParking.validated,
            attributes.BusinessParking.lot, attributes.BusinessParking.valet
        ]) AS flag
    FROM listed
)
SELECT
    amenity, CASE flag WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS answer,
    count(DISTINCT b.business_id) AS n_businesses, count(r.business_id) AS n_reviews,
    avg(r.stars) AS avg_review_stars
FROM flags b LEFT JOIN reviews r ON r.business_id = b.business_id
GROUP BY ALL
