WITH listed AS ({dedupe_businesses}),
complaints AS (SELECT * FROM reviews WHERE stars IN (1, 2) AND date >= '2023-01-01')
SELECT
    b.business_id, b.name, b.city, b.state, b.stars, b.review_count,
    count(r.business_id) AS n_reviews, avg(r.stars) AS avg_review_stars
FROM listed b LEFT JOIN complaints r ON r.business_id = b.business_id
WHERE b.state IN ('VL', 'OS', 'BX') AND list_has_any(b.categories, ['Restaurants', 'Shopping'])
GROUP BY ALL
