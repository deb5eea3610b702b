-- DuckDB sorts a null inside a struct or list last, so nested values are spelled out.
SELECT *
FROM businesses
QUALIFY row_number() OVER (
    PARTITION BY business_id
    ORDER BY
        review_count DESC, name DESC, address DESC, city DESC, state DESC, postal_code DESC,
        latitude DESC, longitude DESC, stars DESC, is_open DESC,
        attributes IS NOT NULL DESC, attributes.RestaurantsTakeOut DESC,
        attributes.BusinessParking IS NOT NULL DESC,
        attributes.BusinessParking.garage DESC, attributes.BusinessParking.street DESC,
        attributes.BusinessParking.validated DESC, attributes.BusinessParking.lot DESC,
        attributes.BusinessParking.valet DESC,
        [coalesce('+' || category, '') FOR category IN categories] DESC,
        hours IS NOT NULL DESC, hours.Monday DESC, hours.Tuesday DESC, hours.Wednesday DESC,
        hours.Thursday DESC, hours.Friday DESC, hours.Saturday DESC, hours.Sunday DESC
) = 1
