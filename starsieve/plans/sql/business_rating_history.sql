SELECT DISTINCT
    business_id, date,
    count(*) OVER so_far AS n_to_date, avg(stars) OVER so_far AS avg_to_date,
    count(*) OVER recent AS n_90d, avg(stars) OVER recent AS avg_90d
FROM reviews
WINDOW
    so_far AS (PARTITION BY business_id ORDER BY date),
    recent AS (
        PARTITION BY business_id ORDER BY epoch_us(date) RANGE 90 * 86400000000 - 1 PRECEDING
    )
