WITH listed AS ({dedupe_businesses}),
memberships AS (SELECT business_id, unnest(list_distinct(categories)) AS category FROM listed),
monthly AS (
    SELECT
        category, date_trunc('month', date)::DATE AS month,
        count(*) AS n_reviews, avg(stars) AS avg_stars
    FROM reviews JOIN memberships USING (business_id)
    GROUP BY ALL
)
SELECT m.*, coalesce(p.n_reviews, 0) AS prior_n_reviews, p.avg_stars AS prior_avg_stars
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.month = m.month - INTERVAL 12 MONTH
