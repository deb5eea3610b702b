WITH latest AS ({dedupe_reviews})
SELECT
    business_id,
    row_number() OVER (
        PARTITION BY business_id ORDER BY votes DESC, date DESC, review_id
    )::INT AS position,
    review_id, votes, stars, date, text
FROM (SELECT *, coalesce(useful, 0) + coalesce(funny, 0) + coalesce(cool, 0) AS votes FROM latest)
QUALIFY position <= 3
