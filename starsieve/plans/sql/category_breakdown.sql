WITH listed AS ({dedupe_businesses})
SELECT
    category, count(*) AS n_businesses, avg(stars) AS avg_stars,
    count(*) / sum(count(*)) OVER () AS share
FROM (SELECT unnest(list_distinct(categories)) AS category, stars FROM listed)
GROUP BY category
