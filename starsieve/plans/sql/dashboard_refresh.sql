WITH listed AS ({dedupe_businesses})
SELECT 'totals' AS panel, 'businesses' AS label, count(*) AS n, avg(stars) AS avg_value FROM listed
UNION ALL
SELECT 'totals', 'reviews', count(*), avg(stars) FROM reviews
UNION ALL
SELECT 'state', state, count(*), avg(stars) FROM listed GROUP BY state
UNION ALL
SELECT 'category', category, count(*), avg(stars)
FROM (SELECT unnest(list_distinct(categories)) AS category, stars FROM listed)
GROUP BY category
UNION ALL
SELECT 'month', strftime(date, '%Y-%m') AS month, count(*), avg(stars) FROM reviews GROUP BY month
UNION ALL
SELECT 'rating', stars::VARCHAR, count(*), avg(stars) FROM reviews GROUP BY stars
UNION ALL
SELECT 'engagement', 'useful', count(useful), avg(useful) FROM reviews
UNION ALL
SELECT 'engagement', 'funny', count(funny), avg(funny) FROM reviews
UNION ALL
SELECT 'engagement', 'cool', count(cool), avg(cool) FROM reviews
