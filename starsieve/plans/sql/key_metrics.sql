WITH listed AS ({dedupe_businesses})
SELECT
    (SELECT count(*) FROM listed) AS total_businesses,
    (SELECT count(*) FROM reviews) AS total_reviews,
    (SELECT avg(stars) FROM listed) AS avg_business_stars,
    (SELECT avg(stars) FROM reviews) AS avg_review_stars
