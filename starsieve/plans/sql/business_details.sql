WITH listed AS ({dedupe_businesses})
SELECT
    b.business_id, b.name, b.city, b.state, b.stars, b.review_count,
    count(r.business_id) AS n_reviews, avg(r.stars) AS avg_review_stars
FROM listed b LEFT JOIN reviews r ON r.business_id = b.business_id
GROUP BY ALL
