-- Monthly EV demand with default assumptions, written as the plain range
-- join of EVs to (region, month) rows.
WITH parts AS (
    SELECT
        upper(nullif(trim(tla), '')) AS tla_name,
        upper(nullif(trim(motive_power), '')) AS motive_power,
        TRY_CAST(trim(first_nz_registration_year) AS BIGINT) AS y,
        TRY_CAST(trim(first_nz_registration_month) AS BIGINT) AS m
    FROM motor_vehicle_raw
), vehicles AS (
    SELECT tla_name, motive_power,
        CASE WHEN y >= 1 AND floor((y * 12 + m - 1) / 12.0) BETWEEN 1 AND 9999
             THEN make_date(CAST(floor((y * 12 + m - 1) / 12.0) AS BIGINT),
                            CAST((y * 12 + m - 1) - 12 * floor((y * 12 + m - 1) / 12.0) + 1 AS BIGINT), 1)
        END AS month
    FROM parts
), evs AS (
    SELECT tla_name, month, CASE motive_power WHEN 'ELECTRIC' THEN 'BEV' ELSE 'PHEV' END AS ev_type
    FROM vehicles
    WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')
      AND tla_name IS NOT NULL AND month IS NOT NULL
), station_dates AS (
    SELECT CASE WHEN json_valid(station_cols) THEN nullif(trim(json_extract_string(station_cols, '$.dateFirstOperational')), '') END AS d
    FROM charging_station
), station_months AS (
    SELECT date_trunc('month', try_strptime(d, '%d/%m/%Y'))::DATE AS fm
    FROM station_dates
    WHERE regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
), bounds AS (
    SELECT
        CASE WHEN s.lo IS NOT NULL AND v.lo IS NOT NULL THEN greatest(s.lo, v.lo) END AS start_month,
        CASE WHEN s.lo IS NOT NULL AND v.lo IS NOT NULL THEN least(s.hi, v.hi) END AS end_month
    FROM (SELECT min(fm) AS lo, max(fm) AS hi FROM station_months) s,
         (SELECT min(month) AS lo, max(month) AS hi FROM vehicles) v
), months AS (
    SELECT CAST(start_month + to_months(CAST(i AS INTEGER)) AS DATE) AS month_date
    FROM bounds, range(240) t(i)
    WHERE start_month + to_months(CAST(i AS INTEGER)) <= end_month
), grid AS (
    SELECT r.tla_name, m.month_date FROM (SELECT DISTINCT tla_name FROM evs) r, months m
), counted AS (
    SELECT g.tla_name, g.month_date,
        count(*) FILTER (WHERE e.month = g.month_date AND e.ev_type = 'BEV') AS new_bev,
        count(*) FILTER (WHERE e.month = g.month_date AND e.ev_type = 'PHEV') AS new_phev,
        count(*) FILTER (WHERE e.ev_type = 'BEV') AS cum_bev,
        count(*) FILTER (WHERE e.ev_type = 'PHEV') AS cum_phev
    FROM grid g
    LEFT JOIN evs e ON e.tla_name = g.tla_name AND e.month <= g.month_date
    GROUP BY g.tla_name, g.month_date
), cents AS (
    -- kWh per BEV = 61.30 * 800 / 400 / 0.90 * 1.0 = 122.6 / 0.9; a PHEV half.
    -- Exact cents: (bev * 10000 + phev * 5000) * 6130 * 80000 * 10000 * 100
    --              / (40000 * 9000 * 1000000), rounded half up.
    SELECT *,
        CAST((CAST(cum_bev AS HUGEINT) * 10000 + CAST(cum_phev AS HUGEINT) * 5000) * 6130 * 80000 * 10000 * 100 AS HUGEINT) AS est_num,
        CAST((CAST(new_bev AS HUGEINT) * 10000 + CAST(new_phev AS HUGEINT) * 5000) * 6130 * 80000 * 10000 * 100 AS HUGEINT) AS new_num,
        CAST(40000 AS HUGEINT) * 9000 * 1000000 AS den
    FROM counted
)
SELECT
    tla_name,
    month_date,
    CAST(new_bev AS INTEGER) AS new_bev_count,
    CAST(new_phev AS INTEGER) AS new_phev_count,
    CAST(cum_bev AS INTEGER) AS cumulative_bev_count,
    CAST(cum_phev AS INTEGER) AS cumulative_phev_count,
    CAST(cum_bev + cum_phev * 0.5 AS DECIMAL(20, 4)) AS cumulative_bev_equivalent_count,
    CAST((new_num // den + CASE WHEN 2 * (new_num % den) >= den THEN 1 ELSE 0 END) AS DECIMAL(38, 0)) / 100 AS new_ev_demand_kwh,
    CAST((est_num // den + CASE WHEN 2 * (est_num % den) >= den THEN 1 ELSE 0 END) AS DECIMAL(38, 0)) / 100 AS estimated_ev_demand_kwh,
    CAST(61.30 AS DECIMAL(10, 2)) AS assumed_bev_battery_capacity_kwh,
    CAST(0.5 AS DECIMAL(10, 4)) AS assumed_phev_capacity_factor,
    CAST(800 AS DECIMAL(10, 2)) AS assumed_monthly_distance_km,
    CAST(400 AS DECIMAL(10, 2)) AS assumed_range_per_charge_km,
    CAST(0.90 AS DECIMAL(10, 4)) AS assumed_charging_efficiency,
    CAST(1.0 AS DECIMAL(10, 4)) AS assumed_public_charging_share
FROM cents
