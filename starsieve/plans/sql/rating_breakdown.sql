WITH listed AS ({dedupe_businesses}),
rated AS (
    SELECT 'review' AS source, stars::DOUBLE AS stars FROM reviews
    UNION ALL
    SELECT 'business', stars FROM listed
)
SELECT source, stars, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM rated
GROUP BY source, stars
