SELECT
    grain, date_trunc(grain, date)::DATE AS period, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT unnest(['day', 'week', 'month', 'year']) AS grain, date, stars FROM reviews)
GROUP BY ALL
