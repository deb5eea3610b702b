WITH dated AS (
    SELECT user_id, date, date_trunc('month', min(date) OVER (PARTITION BY user_id))::DATE AS cohort
    FROM reviews
),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY cohort)
SELECT
    cohort, date_diff('month', cohort, date::DATE)::INT AS months_since, cohort_size,
    count(DISTINCT user_id) AS n_active, count(*) AS n_reviews, n_active / cohort_size AS retention
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
