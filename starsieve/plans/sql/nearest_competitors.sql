WITH listed AS ({dedupe_businesses}),
placed AS (
    SELECT * FROM listed
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude != 0 OR longitude != 0)
),
pairs AS (
    SELECT
        a.business_id, b.business_id AS competitor_id,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ** 2
        ))))::BIGINT AS distance_m,
        a.stars, b.stars AS competitor_stars
    FROM placed a JOIN placed b
        ON a.business_id != b.business_id AND list_has_any(a.categories, b.categories)
)
SELECT
    business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY distance_m, competitor_id)::INT AS position,
    competitor_id, distance_m, stars, competitor_stars
FROM pairs
WHERE distance_m <= 5000
QUALIFY position <= 5
