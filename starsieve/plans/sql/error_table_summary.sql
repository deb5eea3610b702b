WITH coded AS (
    SELECT
        *,
        split_part(error_message, ':', 1) AS head,
        head IN (
            'BAD_ENCODING', 'MALFORMED_JSON', 'NOT_AN_OBJECT', 'MISSING_REQUIRED',
            'EXPECTED_RECORD', 'EXPECTED_ARRAY', 'BAD_VALUE'
        ) AS is_code,
        min(timestamp) OVER (PARTITION BY id) AS first_seen
    FROM load_errors
)
SELECT
    make_timestamp(epoch_us(timestamp))::DATE AS day,
    CASE WHEN is_code THEN head ELSE 'OTHER' END AS error_code,
    CASE
        WHEN is_code AND starts_with(error_message, head || ': ')
        THEN split_part(error_message, ' ', 2)
    END AS field_path,
    count(*) AS n_errors, count(DISTINCT id) AS n_inputs,
    count(*) FILTER (timestamp > first_seen) AS n_recurring
FROM coded
GROUP BY ALL
