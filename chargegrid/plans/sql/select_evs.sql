-- Battery-electric and plug-in hybrid rows of the staged register.
WITH parts AS (
    SELECT
        TRY_CAST(TRY_CAST(trim(objectid) AS DECIMAL(38, 0)) AS BIGINT) AS vehicle_id,
        upper(nullif(trim(tla), '')) AS district_name,
        upper(nullif(trim(motive_power), '')) AS motive_power,
        TRY_CAST(trim(first_nz_registration_year) AS BIGINT) AS y,
        TRY_CAST(trim(first_nz_registration_month) AS BIGINT) AS m,
        make AS vehicle_make,
        model AS vehicle_model,
        vehicle_type,
        vehicle_usage
    FROM motor_vehicle_raw
), staged AS (
    SELECT *,
        CASE WHEN y >= 1 AND floor((y * 12 + m - 1) / 12.0) BETWEEN 1 AND 9999
             THEN make_date(CAST(floor((y * 12 + m - 1) / 12.0) AS BIGINT),
                            CAST((y * 12 + m - 1) - 12 * floor((y * 12 + m - 1) / 12.0) + 1 AS BIGINT), 1)
        END AS first_registration_month_date
    FROM parts
)
SELECT
    vehicle_id,
    district_name AS tla_name,
    first_registration_month_date,
    motive_power,
    CASE motive_power WHEN 'ELECTRIC' THEN 'BEV' ELSE 'PHEV' END AS ev_type,
    vehicle_make,
    vehicle_model,
    vehicle_type,
    vehicle_usage
FROM staged
WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')
