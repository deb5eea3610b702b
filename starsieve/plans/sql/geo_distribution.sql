WITH listed AS ({dedupe_businesses})
SELECT
    'city' AS level, state, city, count(*) AS n_businesses,
    avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM listed
GROUP BY state, city
UNION ALL
SELECT 'state', state, NULL, count(*), avg(latitude), avg(longitude)
FROM listed
GROUP BY state
