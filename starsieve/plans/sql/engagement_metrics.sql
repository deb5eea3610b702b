WITH listed AS ({dedupe_businesses}),
scoped AS (
    SELECT 'stars' AS scope, stars::VARCHAR AS label, useful, funny, cool
    FROM reviews
    UNION ALL
    SELECT 'category', unnest(list_distinct(categories)), useful, funny, cool
    FROM reviews JOIN listed USING (business_id)
)
SELECT
    scope, label, count(*) AS n_reviews,
    avg(useful) AS avg_useful, avg(funny) AS avg_funny, avg(cool) AS avg_cool
FROM scoped
GROUP BY scope, label
UNION ALL
SELECT 'all', 'all', count(*), avg(useful), avg(funny), avg(cool)
FROM reviews
