WITH listed AS ({dedupe_businesses}),
kept AS (
    SELECT *
    FROM listed
    WHERE city IN ('Varnimouth', 'Oskelby', 'Drevenholt')
        AND state IN ('VL', 'OS', 'KR')
        AND list_has_any(categories, ['Restaurants', 'Nightlife'])
)
SELECT 'review' AS kind, business_id, review_id, stars::DOUBLE AS stars, date
FROM reviews
WHERE business_id IN (SELECT business_id FROM kept)
    AND stars IN (4, 5) AND date >= '2022-01-01' AND date < '2024-01-01'
UNION ALL
SELECT 'business', business_id, NULL, stars, NULL
FROM kept
