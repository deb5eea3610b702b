WITH listed AS ({dedupe_businesses}),
known AS (
    SELECT
        business_id, b.state, list_distinct(b.categories) AS own,
        r.stars, year(r.date)::INT AS year
    FROM reviews r JOIN listed b USING (business_id)
)
SELECT
    (8 * grouping(state) + grouping(stars, year))::INT AS level, state, category, stars, year,
    count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, avg(stars) AS avg_stars
FROM (SELECT *, unnest(CASE WHEN len(own) > 0 THEN own ELSE [NULL] END) AS category FROM known)
GROUP BY category, CUBE (state, stars, year)
UNION ALL
SELECT
    (8 * grouping(state) + 4 + grouping(stars, year))::INT, state, NULL, stars, year,
    count(*), count(DISTINCT business_id), avg(stars)
FROM known
GROUP BY CUBE (state, stars, year)
HAVING count(*) > 0
