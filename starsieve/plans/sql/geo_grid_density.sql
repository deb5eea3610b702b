WITH listed AS ({dedupe_businesses})
SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS n_businesses, count(*) FILTER (is_open = 1) AS n_open, avg(stars) AS avg_stars
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM listed)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
