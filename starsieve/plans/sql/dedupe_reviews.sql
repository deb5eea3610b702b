SELECT *
FROM reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY
        date DESC, useful DESC, funny DESC, cool DESC, stars DESC, text DESC, user_id DESC,
        business_id DESC
) = 1
