SELECT
    regexp_replace(line, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS message,
    strlen(message) AS n_bytes
FROM review_lines
