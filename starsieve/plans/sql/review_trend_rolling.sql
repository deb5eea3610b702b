WITH calendar AS (
    SELECT unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM reviews
),
daily AS (
    SELECT day, count(date) AS n, sum(stars) AS stars
    FROM calendar LEFT JOIN reviews ON date::DATE = day
    GROUP BY day
)
SELECT
    day, n AS n_reviews,
    (sum(n) OVER week)::BIGINT AS n_7d,
    sum(stars) OVER week / sum(n) OVER week AS avg_stars_7d,
    (sum(n) OVER four_weeks)::BIGINT AS n_28d,
    sum(stars) OVER four_weeks / sum(n) OVER four_weeks AS avg_stars_28d
FROM daily
WINDOW week AS (ORDER BY day ROWS 6 PRECEDING), four_weeks AS (ORDER BY day ROWS 27 PRECEDING)
