SELECT
    date_trunc('month', date)::DATE AS month, count(*) AS n_rows,
    count(DISTINCT review_id) AS n_review_ids, min(date) AS first_date, max(date) AS last_date,
    sum(coalesce(strlen(text), 0))::BIGINT AS text_bytes
FROM reviews
GROUP BY month
