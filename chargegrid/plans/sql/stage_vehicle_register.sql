-- Staged register: one row per raw row, lenient casts, rolled-over months.
WITH parts AS (
    SELECT
        TRY_CAST(TRY_CAST(trim(objectid) AS DECIMAL(38, 0)) AS BIGINT) AS vehicle_id,
        upper(nullif(trim(tla), '')) AS district_name,
        upper(nullif(trim(motive_power), '')) AS motive_power,
        TRY_CAST(trim(first_nz_registration_year) AS BIGINT) AS first_registration_year,
        TRY_CAST(trim(first_nz_registration_month) AS BIGINT) AS first_registration_month,
        make AS vehicle_make,
        model AS vehicle_model,
        vehicle_type,
        vehicle_usage
    FROM motor_vehicle_raw
)
SELECT
    *,
    CASE
        WHEN first_registration_year >= 1
            AND floor((first_registration_year * 12 + first_registration_month - 1) / 12.0) BETWEEN 1 AND 9999
        THEN make_date(
            CAST(floor((first_registration_year * 12 + first_registration_month - 1) / 12.0) AS BIGINT),
            CAST((first_registration_year * 12 + first_registration_month - 1)
                - 12 * floor((first_registration_year * 12 + first_registration_month - 1) / 12.0) + 1 AS BIGINT),
            1)
    END AS first_registration_month_date
FROM parts
