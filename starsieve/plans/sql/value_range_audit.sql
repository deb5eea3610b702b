SELECT
    unnest(['review_stars', 'review_votes', 'review_text', 'review_repeat']) AS check_name,
    count(*) AS n_rows,
    unnest([
        count(*) FILTER (stars < 1 OR stars > 5),
        count(*) FILTER (useful < 0 OR funny < 0 OR cool < 0),
        count(*) FILTER (text IS NULL OR text = '' OR text = 'None'),
        count(*) - count(DISTINCT review_id)
    ]) AS n_failed
FROM reviews
UNION ALL
SELECT
    unnest([
        'business_stars', 'business_position', 'business_open', 'business_count', 'business_repeat'
    ]),
    count(*),
    unnest([
        count(*) FILTER (stars NOT IN (1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)),
        count(*) FILTER (
            abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)
        ),
        count(*) FILTER (is_open NOT IN (0, 1)),
        count(*) FILTER (review_count < 0),
        count(*) - count(DISTINCT business_id)
    ])
FROM businesses
