WITH listed AS ({dedupe_businesses}),
entries AS (
    SELECT
        state,
        unnest([
            'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'
        ]) AS weekday,
        unnest([
            hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday,
            hours.Saturday, hours.Sunday
        ]) AS entry
    FROM listed
),
numbers AS (
    SELECT *, CASE
        WHEN regexp_full_match(entry, '[0-9]{1,2}:[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}')
        THEN regexp_extract_all(entry, '[0-9]+')::INT[]
    END AS n
    FROM entries
),
spans AS (
    SELECT *, CASE
        WHEN n[1] < 24 AND n[2] < 60 AND n[3] < 24 AND n[4] < 60
        THEN n[3] * 60 + n[4] - n[1] * 60 - n[2]
    END AS span
    FROM numbers
)
SELECT
    state, weekday, count(entry) AS n_listed, count(entry) - count(span) AS n_unreadable,
    count(*) FILTER (span = 0) AS n_all_day,
    avg(CASE WHEN span <= 0 THEN span + 1440 ELSE span END) AS avg_minutes
FROM spans
GROUP BY state, weekday
