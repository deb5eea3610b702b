WITH listed AS ({dedupe_businesses}),
matching_businesses AS (
    SELECT f.filter_id, b.business_id, b.stars
    FROM report_filters f JOIN listed b
        ON (coalesce(len(f.cities), 0) = 0 OR list_has_any(f.cities, [b.city]))
        AND (coalesce(len(f.states), 0) = 0 OR list_has_any(f.states, [b.state]))
        AND (coalesce(len(f.categories), 0) = 0 OR list_has_any(f.categories, b.categories))
),
matching_reviews AS (
    SELECT f.filter_id, r.stars
    FROM report_filters f JOIN reviews r
        ON (coalesce(len(f.ratings), 0) = 0 OR list_contains(f.ratings, r.stars))
        AND (f.start_date IS NULL OR r.date::DATE >= f.start_date)
        AND (f.end_date IS NULL OR r.date::DATE < f.end_date)
    LEFT JOIN matching_businesses b ON b.filter_id = f.filter_id AND b.business_id = r.business_id
    WHERE b.business_id IS NOT NULL
        OR coalesce(len(f.cities), 0) + coalesce(len(f.states), 0)
            + coalesce(len(f.categories), 0) = 0
)
SELECT
    filter_id, coalesce(b.n, 0) AS total_businesses, coalesce(r.n, 0) AS total_reviews,
    b.mean AS avg_business_stars, r.mean AS avg_review_stars
FROM report_filters
LEFT JOIN (
    SELECT filter_id, count(*) AS n, avg(stars) AS mean FROM matching_businesses GROUP BY filter_id
) b USING (filter_id)
LEFT JOIN (
    SELECT filter_id, count(*) AS n, avg(stars) AS mean FROM matching_reviews GROUP BY filter_id
) r USING (filter_id)
