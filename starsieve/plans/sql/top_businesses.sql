WITH listed AS ({dedupe_businesses}),
rated AS (
    SELECT business_id, count(*) AS n_reviews, sum(stars)::DOUBLE / count(*) AS avg_review_stars
    FROM reviews
    GROUP BY business_id
    HAVING count(*) >= 5
)
SELECT
    state, city, category,
    row_number() OVER (
        PARTITION BY state, city, category
        ORDER BY avg_review_stars DESC, n_reviews DESC, business_id
    )::INT AS position,
    business_id, name, n_reviews, avg_review_stars
FROM (SELECT *, unnest(list_distinct(categories)) AS category FROM listed)
JOIN rated USING (business_id)
QUALIFY position <= 5
