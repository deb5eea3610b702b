WITH listed AS ({dedupe_businesses})
SELECT
    b.state, b.city, count(DISTINCT b.business_id) AS n_businesses,
    count(r.business_id) AS n_reviews, count(DISTINCT r.user_id) AS n_reviewers,
    avg(r.stars) AS avg_stars, avg(r.useful) AS avg_useful, avg(r.funny) AS avg_funny,
    avg(r.cool) AS avg_cool
FROM listed b LEFT JOIN reviews r ON r.business_id = b.business_id
GROUP BY b.state, b.city
