SELECT
    user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
    count(DISTINCT date_trunc('month', date)) AS n_active_months,
    min(date) AS first_date, max(date) AS last_date, avg(stars) AS avg_stars,
    avg(useful) AS avg_useful, avg(funny) AS avg_funny, avg(cool) AS avg_cool
FROM reviews
GROUP BY user_id
