"""Plain SQL (DuckDB) for the models that involve regions, supply and
the comparison.

These restate each query as the plain relational definition — range joins
of rows to months, a pairwise point-in-polygon test of every station against
every boundary edge — so tests can check the distributed rewrites against
an independent formulation.  The raw feeds are views named after the feeds.
Fragments below are common table expressions; each query constant is one
complete statement.
"""

from __future__ import annotations

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PT = rf"{_NUM}\s+{_NUM}"
_RING = rf"\(\s*{_PT}(?:\s*,\s*{_PT})*\s*\)"
_POLY = rf"\(\s*{_RING}(?:\s*,\s*{_RING})*\s*\)"
_MULTI = rf"\(\s*{_POLY}(?:\s*,\s*{_POLY})*\s*\)"

# Staged vehicles: lenient casts, rolled-over registration months.
VEHICLES = r"""
vehicle_parts AS (
    SELECT
        TRY_CAST(TRY_CAST(trim(objectid) AS DECIMAL(38, 0)) AS BIGINT) AS vehicle_id,
        upper(nullif(trim(tla), '')) AS district_name,
        upper(nullif(trim(motive_power), '')) AS motive_power,
        TRY_CAST(trim(first_nz_registration_year) AS BIGINT) AS y,
        TRY_CAST(trim(first_nz_registration_month) AS BIGINT) AS m,
        make AS vehicle_make, model AS vehicle_model, vehicle_type, vehicle_usage, loaded_at,
        objectid AS raw_objectid, tla AS raw_tla, motive_power AS raw_motive_power,
        first_nz_registration_year AS raw_year, first_nz_registration_month AS raw_month
    FROM motor_vehicle_raw
), vehicles AS (
    SELECT *,
        CASE WHEN y >= 1 AND floor((y * 12 + m - 1) / 12.0) BETWEEN 1 AND 9999
             THEN make_date(CAST(floor((y * 12 + m - 1) / 12.0) AS BIGINT),
                            CAST((y * 12 + m - 1) - 12 * floor((y * 12 + m - 1) / 12.0) + 1 AS BIGINT), 1)
        END AS first_registration_month_date
    FROM vehicle_parts
)"""

# Staged stations (with a row number so repeated rows stay apart).
STATIONS = r"""
station_json AS (
    SELECT row_number() OVER () AS station_row, loaded_at, station_cols,
           CASE WHEN json_valid(station_cols) AND json_type(station_cols) = 'OBJECT' THEN station_cols END AS s
    FROM charging_station
), station_fields AS (
    SELECT station_row, loaded_at, station_cols, s IS NOT NULL AS json_ok,
        TRY_CAST(TRY_CAST(json_extract_string(s, '$.OBJECTID') AS DECIMAL(38, 0)) AS BIGINT) AS station_id,
        TRY_CAST(nullif(trim(json_extract_string(s, '$.latitude')), '') AS DECIMAL(10, 6)) AS latitude,
        TRY_CAST(nullif(trim(json_extract_string(s, '$.longitude')), '') AS DECIMAL(10, 6)) AS longitude_raw,
        nullif(trim(json_extract_string(s, '$.dateFirstOperational')), '') AS d,
        nullif(trim(json_extract_string(s, '$.OPERATOR')), '') AS station_operator,
        upper(trim(json_extract_string(s, '$.GlobalID'))) AS station_global_id,
        TRY_CAST(TRY_CAST(json_extract_string(s, '$.numberOfConnectors') AS DECIMAL(38, 0)) AS BIGINT) AS connector_count,
        nullif(trim(json_extract_string(s, '$.connectorsList')), '') AS connector_list_raw
    FROM station_json
), station_typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS first_operation_date,
        CASE WHEN station_id = 160478 AND longitude_raw = 76.088402
             THEN CAST(176.088402 AS DECIMAL(10, 6)) ELSE longitude_raw END AS longitude
    FROM station_fields
), stations AS (
    SELECT *,
        CAST(date_trunc('month', first_operation_date) AS DATE) AS first_operational_month,
        CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN longitude END AS point_lon,
        CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN latitude END AS point_lat
    FROM station_typed
)"""

# Connector groups of a station table called {src}; power kept to {scale} places.
CONNECTORS = r"""
{name}_split AS (
    SELECT station_id, first_operational_month, string_split(connector_list_raw, '}},{{') AS parts
    FROM {src} WHERE connector_list_raw IS NOT NULL
), {name}_groups AS (
    SELECT station_id, first_operational_month, pos, trim(trim(parts[pos]), '{{}}') AS connector_raw
    FROM {name}_split, unnest(range(1, len(parts) + 1)) AS t(pos)
), {name} AS (
    SELECT
        CAST(station_id AS VARCHAR) || '-' || CAST(pos AS VARCHAR) AS connector_config_id,
        station_id, first_operational_month, CAST(pos AS INTEGER) AS connector_group_number, connector_raw,
        nullif(trim(split_part(connector_raw, ',', 1)), '') AS current_type,
        {power} AS power_kw,
        nullif(trim(split_part(connector_raw, ',', 3)), '') AS connector_type,
        upper(nullif(trim(replace(lower(split_part(connector_raw, ',', 4)), 'status:', '')), '')) AS connector_status,
        TRY_CAST(TRY_CAST(trim(replace(lower(trim(split_part(connector_raw, ',', 5))), 'count:', '')) AS DECIMAL(38, 0)) AS BIGINT) AS connector_count
    FROM {name}_groups
)"""

_POWER_TEXT = "trim(replace(lower(trim(split_part(connector_raw, ',', 2))), 'kw', ''))"
POWER_WHOLE = f"TRY_CAST(TRY_CAST({_POWER_TEXT} AS DECIMAL(38, 0)) AS BIGINT)"
POWER_CENTS = f"TRY_CAST(TRY_CAST({_POWER_TEXT} AS DECIMAL(38, 2)) AS DECIMAL(10, 2))"


def connectors(name: str = "connectors", src: str = "stations", power: str = POWER_WHOLE) -> str:
    return CONNECTORS.format(name=name, src=src, power=power)


# Staged boundary rows, their shapes as points, and the validity flag.
REGIONS = (
    r"""
region_rows AS (
    SELECT row_number() OVER () AS region_row,
        nullif(trim(tla_code), '') AS tla_code,
        nullif(trim(tla_name), '') AS tla_name,
        nullif(trim(tla_name_ascii), '') AS tla_name_ascii,
        upper(nullif(trim(tla_name_ascii), '')) AS tla_name_key,
        TRY_CAST(TRY_CAST(boundary_year AS DECIMAL(38, 0)) AS INTEGER) AS boundary_year,
        nullif(trim(boundary_wkt), '') AS boundary_wkt
    FROM tla_boundaries_raw
), region_polys AS (
    SELECT region_row,
        CASE WHEN regexp_full_match(boundary_wkt, '(?i)\s*(?:POLYGON\s*"""
    + _POLY
    + r"""|MULTIPOLYGON\s*"""
    + _MULTI
    + r""")\s*')
             THEN regexp_extract_all(boundary_wkt, '\(\s*(\([^()]*\)(?:\s*,\s*\([^()]*\))*)\s*\)', 1) END AS polys
    FROM region_rows
), region_rings AS (
    SELECT region_row, p AS poly, regexp_extract_all(polys[p], '\(([^()]*)\)', 1) AS rings
    FROM region_polys, unnest(range(1, len(polys) + 1)) AS t(p)
    WHERE polys IS NOT NULL
), region_ring_points AS (
    SELECT region_row, poly, r AS ring, string_split(rings[r], ',') AS pts
    FROM region_rings, unnest(range(1, len(rings) + 1)) AS t(r)
), region_points AS (
    SELECT region_row, poly, ring, i, len(pts) AS n,
        TRY_CAST(string_split_regex(trim(pts[i]), '\s+')[1] AS DECIMAL(12, 9)) AS x,
        TRY_CAST(string_split_regex(trim(pts[i]), '\s+')[2] AS DECIMAL(12, 9)) AS y
    FROM region_ring_points, unnest(range(1, len(pts) + 1)) AS t(i)
), region_ring_ok AS (
    SELECT region_row, poly, ring,
        count(*) >= 4
        AND bool_and(x IS NOT NULL AND y IS NOT NULL AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90)
        AND max(CASE WHEN i = 1 THEN x END) = max(CASE WHEN i = n THEN x END)
        AND max(CASE WHEN i = 1 THEN y END) = max(CASE WHEN i = n THEN y END) AS ok
    FROM region_points GROUP BY region_row, poly, ring
), region_valid AS (
    SELECT r.region_row, coalesce(bool_and(k.ok), FALSE) AND count(k.ok) > 0 AS is_valid_tla_geography
    FROM region_rows r LEFT JOIN region_ring_ok k ON r.region_row = k.region_row
    GROUP BY r.region_row
), regions AS (
    SELECT r.*, v.is_valid_tla_geography
    FROM region_rows r JOIN region_valid v ON r.region_row = v.region_row
), region_edges AS (
    SELECT a.region_row, a.poly, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM region_points a
    JOIN region_points b ON a.region_row = b.region_row AND a.poly = b.poly AND a.ring = b.ring AND b.i = a.i + 1
    JOIN regions g ON g.region_row = a.region_row AND g.is_valid_tla_geography
)"""
)

# Every staged station row against every valid boundary row it is covered by.
ASSIGNMENTS = r"""
station_points AS (
    SELECT DISTINCT point_lon AS px, point_lat AS py FROM stations WHERE point_lon IS NOT NULL
), edge_tests AS (
    SELECT p.px, p.py, e.region_row, e.poly,
        (e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) AS c,
        e.x1, e.y1, e.x2, e.y2
    FROM station_points p, region_edges e
), covered AS (
    SELECT px, py, region_row
    FROM edge_tests
    GROUP BY px, py, region_row, poly
    HAVING count(*) FILTER (WHERE (y1 > py) <> (y2 > py) AND c <> 0 AND (c > 0) = (y2 > y1)) % 2 = 1
        OR bool_or(c = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2) AND py BETWEEN least(y1, y2) AND greatest(y1, y2))
), covered_rows AS (
    SELECT DISTINCT px, py, region_row FROM covered
), assignments AS (
    SELECT s.station_id, s.station_global_id, s.point_lon, s.point_lat,
        g.tla_code, g.tla_name, g.tla_name_ascii, g.tla_name_key, g.boundary_year,
        CASE WHEN g.tla_code IS NOT NULL THEN 'MATCHED' ELSE 'UNMATCHED' END AS mapping_status
    FROM stations s
    LEFT JOIN covered_rows c ON c.px = s.point_lon AND c.py = s.point_lat
    LEFT JOIN regions g ON g.region_row = c.region_row
)"""

SPINE = r"""
spine AS (
    SELECT CAST(DATE '2015-10-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month_date,
           day(last_day(CAST(DATE '2015-10-01' + to_months(CAST(i AS INTEGER)) AS DATE))) AS day_in_month
    FROM range(98) t(i)
)"""

# Monthly supply as the literal range join of connector rows to months.
SUPPLY = r"""
{name}_base AS (
    SELECT c.station_id, c.connector_status, CAST(c.power_kw AS DECIMAL(10, 2)) AS power_kw,
        {weight} AS w, s.first_operational_month, coalesce(a.{region}, 'UNMATCHED') AS tla_name
    FROM {conn} c
    LEFT JOIN stations s ON c.station_id = s.station_id
    LEFT JOIN assignments a ON c.station_id = a.station_id
), {name} AS (
    SELECT m.month_date, b.tla_name,
        count(DISTINCT b.station_id) AS station_count,
        CAST(sum(CASE WHEN b.connector_status = 'OPERATIVE' THEN b.w ELSE 0 END) AS BIGINT) AS active_connector_count,
        CAST(sum(CASE WHEN b.connector_status = 'OPERATIVE' THEN b.power_kw * 8 * m.day_in_month * b.w ELSE 0 END)
             AS DECIMAL(24, 2)) AS monthly_theoretical_output_kwh
    FROM {name}_base b JOIN spine m ON b.first_operational_month <= m.month_date
    GROUP BY m.month_date, b.tla_name
)"""


def supply(name="supply", region="tla_name", weight="1", conn="connectors") -> str:
    return SUPPLY.format(name=name, region=region, weight=weight, conn=conn)


# Monthly demand with default assumptions, as the literal range join.
DEMAND = r"""
evs AS (
    SELECT district_name AS tla_name, first_registration_month_date AS month,
        CASE motive_power WHEN 'ELECTRIC' THEN 'BEV' ELSE 'PHEV' END AS ev_type
    FROM vehicles
    WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')
      AND district_name IS NOT NULL AND first_registration_month_date IS NOT NULL
), demand_bounds AS (
    SELECT
        CASE WHEN s.lo IS NOT NULL AND v.lo IS NOT NULL THEN greatest(s.lo, v.lo) END AS start_month,
        CASE WHEN s.lo IS NOT NULL AND v.lo IS NOT NULL THEN least(s.hi, v.hi) END AS end_month
    FROM (SELECT min(first_operational_month) AS lo, max(first_operational_month) AS hi FROM stations) s,
         (SELECT min(first_registration_month_date) AS lo, max(first_registration_month_date) AS hi FROM vehicles) v
), demand_months AS (
    SELECT CAST(start_month + to_months(CAST(i AS INTEGER)) AS DATE) AS month_date
    FROM demand_bounds, range(240) t(i)
    WHERE start_month + to_months(CAST(i AS INTEGER)) <= end_month
), demand_counts AS (
    SELECT g.tla_name, g.month_date,
        count(e.month) FILTER (WHERE e.month = g.month_date AND e.ev_type = 'BEV') AS new_bev,
        count(e.month) FILTER (WHERE e.month = g.month_date AND e.ev_type = 'PHEV') AS new_phev,
        count(e.month) FILTER (WHERE e.ev_type = 'BEV') AS cum_bev,
        count(e.month) FILTER (WHERE e.ev_type = 'PHEV') AS cum_phev
    FROM (SELECT r.tla_name, m.month_date FROM (SELECT DISTINCT tla_name FROM evs) r, demand_months m) g
    LEFT JOIN evs e ON e.tla_name = g.tla_name AND e.month <= g.month_date
    GROUP BY g.tla_name, g.month_date
), demand AS (
    -- kWh per BEV = 61.30 * (800 / 400) / 0.90 * 1.0; a PHEV half of it.
    -- Exact cents = (bev * 10000 + phev * 5000) * 6130 * 80000 * 10000 * 100
    --               / (40000 * 9000 * 1000000), rounded half up.
    SELECT tla_name, month_date,
        CAST(new_bev AS INTEGER) AS new_bev_count, CAST(new_phev AS INTEGER) AS new_phev_count,
        CAST(cum_bev AS INTEGER) AS cumulative_bev_count, CAST(cum_phev AS INTEGER) AS cumulative_phev_count,
        CAST(cum_bev + cum_phev * 0.5 AS DECIMAL(20, 4)) AS cumulative_bev_equivalent_count,
        CAST(CAST(((CAST(new_bev AS HUGEINT) * 10000 + CAST(new_phev AS HUGEINT) * 5000) * 490400000000000
                   + 180000000000000) // 360000000000000 AS DECIMAL(38, 0)) / 100 AS DECIMAL(24, 2)) AS new_ev_demand_kwh,
        CAST(CAST(((CAST(cum_bev AS HUGEINT) * 10000 + CAST(cum_phev AS HUGEINT) * 5000) * 490400000000000
                   + 180000000000000) // 360000000000000 AS DECIMAL(38, 0)) / 100 AS DECIMAL(24, 2)) AS estimated_ev_demand_kwh
    FROM demand_counts
)"""

# The comparison of a demand and a supply table called {d} and {s}.
RATE = r"""
{name}_regions AS (
    SELECT DISTINCT upper(trim(tla_name_key)) AS tla_name FROM regions WHERE tla_name_key IS NOT NULL
), {name}_d AS (
    SELECT upper(trim(tla_name)) AS tla_name, month_date,
        CAST(sum(coalesce(estimated_ev_demand_kwh, 0)) AS DECIMAL(24, 2)) AS v
    FROM {d} WHERE tla_name IS NOT NULL AND month_date IS NOT NULL GROUP BY 1, 2
), {name}_s AS (
    SELECT upper(trim(tla_name)) AS tla_name, month_date,
        CAST(sum(coalesce(monthly_theoretical_output_kwh, 0)) AS DECIMAL(24, 2)) AS v
    FROM {s} WHERE tla_name IS NOT NULL AND month_date IS NOT NULL GROUP BY 1, 2
), {name}_bounds AS (
    SELECT CASE WHEN d.lo IS NOT NULL AND s.lo IS NOT NULL THEN greatest(d.lo, s.lo) END AS lo,
           CASE WHEN d.lo IS NOT NULL AND s.lo IS NOT NULL THEN least(d.hi, s.hi) END AS hi
    FROM (SELECT min(month_date) lo, max(month_date) hi FROM {name}_d) d,
         (SELECT min(month_date) lo, max(month_date) hi FROM {name}_s) s
), {name}_months AS (
    SELECT DISTINCT month_date FROM (SELECT month_date FROM {name}_d UNION ALL SELECT month_date FROM {name}_s) u, {name}_bounds b
    WHERE u.month_date BETWEEN b.lo AND b.hi
), {name}_joined AS (
    SELECT r.tla_name, m.month_date, coalesce(d.v, 0) AS dem, coalesce(s.v, 0) AS sup
    FROM {name}_regions r CROSS JOIN {name}_months m
    LEFT JOIN {name}_d d ON d.tla_name = r.tla_name AND d.month_date = m.month_date
    LEFT JOIN {name}_s s ON s.tla_name = r.tla_name AND s.month_date = m.month_date
), {name} AS (
    SELECT md5(tla_name || '|' || strftime(month_date, '%Y-%m-%d')) AS rate_sk, tla_name, month_date,
        CAST(dem AS DECIMAL(24, 2)) AS estimated_ev_demand_kwh,
        CAST(sup AS DECIMAL(24, 2)) AS monthly_theoretical_output_kwh,
        CAST(sup - dem AS DECIMAL(25, 2)) AS supply_demand_gap_kwh,
        CASE WHEN dem > 0 THEN CAST(
            (CAST(sup * 100 AS HUGEINT) * 1000000 * 2 + CAST(dem * 100 AS HUGEINT))
            // (2 * CAST(dem * 100 AS HUGEINT)) AS DECIMAL(38, 0)) / 1000000 END AS r
    FROM {name}_joined
)"""


def rate(name="rate", d="demand", s="supply") -> str:
    return RATE.format(name=name, d=d, s=s)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


_RATE_SELECT = """
SELECT rate_sk, tla_name, month_date, estimated_ev_demand_kwh, monthly_theoretical_output_kwh,
    supply_demand_gap_kwh, CAST(r AS DECIMAL(18, 6)) AS connector_output_to_ev_input_rate
FROM {name}"""

_BASE = (VEHICLES, STATIONS, REGIONS)

STAGE_REGION_BOUNDARIES_SQL = _with(REGIONS) + """
SELECT tla_code, tla_name, tla_name_ascii, tla_name_key, boundary_year, boundary_wkt, is_valid_tla_geography
FROM regions"""

ASSIGN_STATION_REGIONS_SQL = _with(STATIONS, REGIONS, ASSIGNMENTS) + """
SELECT * FROM assignments"""

MATCHED_STATIONS_SQL = _with(STATIONS, REGIONS, ASSIGNMENTS) + """
SELECT * FROM assignments WHERE mapping_status = 'MATCHED'"""

MONTHLY_SUPPLY_SQL = _with(STATIONS, REGIONS, ASSIGNMENTS, connectors(), SPINE, supply()) + """
SELECT * FROM supply"""

MONTHLY_SUPPLY_BY_ASCII_KEY_SQL = _with(
    STATIONS, REGIONS, ASSIGNMENTS, connectors(), SPINE, supply(region="tla_name_key")
) + """
SELECT * FROM supply"""

MONTHLY_SUPPLY_WEIGHTED_BY_COUNT_SQL = _with(
    STATIONS, REGIONS, ASSIGNMENTS, connectors(), SPINE, supply(weight="coalesce(c.connector_count, 1)")
) + """
SELECT * FROM supply"""

MONTHLY_SUPPLY_FRACTIONAL_POWER_SQL = _with(
    STATIONS, REGIONS, ASSIGNMENTS, connectors(power=POWER_CENTS), SPINE, supply()
) + """
SELECT * FROM supply"""

SUPPLY_DEMAND_RATE_SQL = _with(
    *_BASE, ASSIGNMENTS, connectors(), SPINE, supply(), DEMAND, rate()
) + _RATE_SELECT.format(name="rate")

SUPPLY_DEMAND_RATE_BY_ASCII_KEY_SQL = _with(
    *_BASE, ASSIGNMENTS, connectors(), SPINE, supply(region="tla_name_key"), DEMAND, rate()
) + _RATE_SELECT.format(name="rate")

FCT_MISMATCH_SQL = _with(*_BASE, ASSIGNMENTS, connectors(), SPINE, supply(), DEMAND, rate()) + """
SELECT t.rate_sk, t.tla_name, t.month_date, CAST(t.r AS DECIMAL(18, 6)) AS connector_output_to_ev_input_rate,
    g.tla_name AS tla_display_name, m.month_date AS calendar_month_date
FROM rate t
LEFT JOIN regions g ON g.tla_name_key = t.tla_name
LEFT JOIN spine m ON m.month_date = t.month_date"""

DIM_CONNECTOR_SQL = _with(STATIONS, REGIONS, ASSIGNMENTS, connectors()) + """
SELECT md5(c.connector_config_id) AS connector_key, c.*, a.station_global_id, a.tla_name_key
FROM connectors c LEFT JOIN assignments a ON c.station_id = a.station_id"""

DUPLICATE_REGION_MATCHES_SQL = _with(STATIONS, REGIONS, ASSIGNMENTS) + """
SELECT station_id,
    min(struct_pack(lon := point_lon, lat := point_lat)).lon AS point_lon,
    min(struct_pack(lon := point_lon, lat := point_lat)).lat AS point_lat,
    count(*) AS match_count,
    list_sort(list_distinct(list(tla_name_key) FILTER (WHERE tla_name_key IS NOT NULL))) AS region_keys
FROM assignments
WHERE tla_name IS NOT NULL AND station_id IS NOT NULL
GROUP BY station_id
HAVING count(*) >= 2"""

TOP_UNDERSUPPLIED_REGIONS_SQL = _with(*_BASE, ASSIGNMENTS, connectors(), SPINE, supply(), DEMAND, rate()) + """
SELECT month_date, rank, tla_name, estimated_ev_demand_kwh, monthly_theoretical_output_kwh, supply_demand_gap_kwh
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month_date ORDER BY supply_demand_gap_kwh, tla_name) AS INTEGER) AS rank
    FROM rate
) WHERE rank <= 5"""

REGIONS_WITHOUT_OPERATIVE_SUPPLY_SQL = _with(*_BASE, ASSIGNMENTS, connectors(), SPINE, supply(), DEMAND, rate()) + """
SELECT tla_name, month_date, estimated_ev_demand_kwh
FROM rate
WHERE month_date = (SELECT max(month_date) FROM rate)
  AND estimated_ev_demand_kwh > 0 AND monthly_theoretical_output_kwh = 0"""

EVS_PER_OPERATIVE_CONNECTOR_SQL = _with(*_BASE, ASSIGNMENTS, connectors(), SPINE, supply(), DEMAND, rate()) + """
SELECT r.tla_name, r.month_date,
    CAST(coalesce(d.f, 0) AS BIGINT) AS ev_fleet,
    CAST(coalesce(s.g, 0) AS BIGINT) AS operative_groups,
    CASE WHEN coalesce(s.g, 0) <> 0 THEN coalesce(d.f, 0) / s.g END AS evs_per_group
FROM rate r
LEFT JOIN (SELECT upper(trim(tla_name)) AS tla_name, month_date,
                  sum(cumulative_bev_count + cumulative_phev_count) AS f
           FROM demand GROUP BY 1, 2) d
    ON d.tla_name = r.tla_name AND d.month_date = r.month_date
LEFT JOIN (SELECT upper(trim(tla_name)) AS tla_name, month_date, sum(active_connector_count) AS g
           FROM supply GROUP BY 1, 2) s
    ON s.tla_name = r.tla_name AND s.month_date = r.month_date"""

PLAIN_SQL = {
    "stage_region_boundaries": STAGE_REGION_BOUNDARIES_SQL,
    "assign_station_regions": ASSIGN_STATION_REGIONS_SQL,
    "matched_stations": MATCHED_STATIONS_SQL,
    "monthly_supply": MONTHLY_SUPPLY_SQL,
    "monthly_supply_by_ascii_key": MONTHLY_SUPPLY_BY_ASCII_KEY_SQL,
    "monthly_supply_weighted_by_count": MONTHLY_SUPPLY_WEIGHTED_BY_COUNT_SQL,
    "monthly_supply_fractional_power": MONTHLY_SUPPLY_FRACTIONAL_POWER_SQL,
    "supply_demand_rate": SUPPLY_DEMAND_RATE_SQL,
    "supply_demand_rate_by_ascii_key": SUPPLY_DEMAND_RATE_BY_ASCII_KEY_SQL,
    "fct_mismatch": FCT_MISMATCH_SQL,
    "dim_connector": DIM_CONNECTOR_SQL,
    "duplicate_region_matches": DUPLICATE_REGION_MATCHES_SQL,
    "top_undersupplied_regions": TOP_UNDERSUPPLIED_REGIONS_SQL,
    "regions_without_operative_supply": REGIONS_WITHOUT_OPERATIVE_SUPPLY_SQL,
    "evs_per_operative_connector": EVS_PER_OPERATIVE_CONNECTOR_SQL,
}


# Latest record per vehicle id and per station id.
CURRENT_VEHICLES = r"""
current_vehicles AS (
    SELECT * FROM (
        SELECT v.*, row_number() OVER (
            PARTITION BY vehicle_id
            ORDER BY loaded_at DESC, raw_objectid DESC NULLS LAST, raw_tla DESC NULLS LAST,
                raw_motive_power DESC NULLS LAST, raw_year DESC NULLS LAST, raw_month DESC NULLS LAST,
                vehicle_make DESC NULLS LAST, vehicle_model DESC NULLS LAST,
                vehicle_type DESC NULLS LAST, vehicle_usage DESC NULLS LAST) AS rn
        FROM vehicles v WHERE vehicle_id IS NOT NULL
    ) WHERE rn = 1
)"""

CURRENT_STATIONS = r"""
current_stations AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (PARTITION BY station_id ORDER BY loaded_at DESC, station_cols DESC) AS rn
        FROM stations s WHERE json_ok AND station_id IS NOT NULL
    ) WHERE rn = 1
)"""

_VEHICLE_OUT = """vehicle_id, district_name, motive_power, y AS first_registration_year, m AS first_registration_month,
    vehicle_make, vehicle_model, vehicle_type, vehicle_usage, first_registration_month_date"""

UPSERT_VEHICLE_REGISTER_SQL = _with(VEHICLES, CURRENT_VEHICLES) + f"""
SELECT {_VEHICLE_OUT}, loaded_at FROM current_vehicles"""

UPSERT_STATION_FEED_SQL = _with(STATIONS, CURRENT_STATIONS) + """
SELECT station_id, station_global_id, first_operation_date, first_operational_month, longitude, latitude,
    point_lon, point_lat, station_operator, connector_count, connector_list_raw, loaded_at
FROM current_stations"""

QUARANTINE_STATION_RECORDS_SQL = _with(STATIONS) + """
SELECT station_id, reason, station_cols, loaded_at FROM (
    SELECT station_id, 'bad_json' AS reason, station_cols, loaded_at FROM stations WHERE NOT json_ok
    UNION ALL SELECT station_id, 'no_station_id', station_cols, loaded_at FROM stations WHERE json_ok AND station_id IS NULL
    UNION ALL SELECT station_id, 'no_point', station_cols, loaded_at FROM stations WHERE json_ok AND point_lon IS NULL
    UNION ALL SELECT station_id, 'no_first_date', station_cols, loaded_at FROM stations WHERE json_ok AND first_operation_date IS NULL
    UNION ALL SELECT station_id, 'no_connector_list', station_cols, loaded_at FROM stations WHERE json_ok AND connector_list_raw IS NULL
    UNION ALL SELECT station_id, 'unsplit_groups', station_cols, loaded_at FROM stations
        WHERE json_ok AND contains(connector_list_raw, '}, {')
)"""

VEHICLE_DUPLICATE_REPORT_SQL = _with(VEHICLES) + """
SELECT vehicle_id, count(*) AS row_count,
    count(DISTINCT struct_pack(a := raw_objectid, b := raw_tla, c := raw_motive_power, d := raw_year,
        e := raw_month, f := vehicle_make, g := vehicle_model, h := vehicle_type, i := vehicle_usage)) AS version_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM vehicles WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id HAVING count(*) >= 2"""

REGISTRATION_LATENESS_PROFILE_SQL = _with(VEHICLES) + """
SELECT CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS load_month,
    CASE WHEN first_registration_month_date IS NULL THEN 'unknown'
         WHEN CAST(loaded_at AS DATE) - first_registration_month_date < 0 THEN 'negative'
         WHEN CAST(loaded_at AS DATE) - first_registration_month_date <= 31 THEN '0-31'
         WHEN CAST(loaded_at AS DATE) - first_registration_month_date <= 365 THEN '32-365'
         WHEN CAST(loaded_at AS DATE) - first_registration_month_date <= 1825 THEN '366-1825'
         ELSE 'over 1825' END AS bucket,
    count(*) AS row_count,
    count(*) FILTER (WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')) AS ev_row_count
FROM vehicles GROUP BY 1, 2"""

UNPARSED_CONNECTOR_GROUPS_SQL = _with(STATIONS, connectors()) + """
SELECT connector_config_id, station_id, connector_raw,
    list_filter([CASE WHEN current_type IS NULL THEN 'current_type' END,
                 CASE WHEN power_kw IS NULL THEN 'power_kw' END,
                 CASE WHEN connector_type IS NULL THEN 'connector_type' END,
                 CASE WHEN connector_status IS NULL THEN 'connector_status' END,
                 CASE WHEN connector_count IS NULL THEN 'connector_count' END], lambda x: x IS NOT NULL) AS missing_fields
FROM connectors
WHERE current_type IS NULL OR power_kw IS NULL OR connector_type IS NULL
   OR connector_status IS NULL OR connector_count IS NULL"""

UNMATCHED_VEHICLE_REGIONS_SQL = _with(VEHICLES, REGIONS) + """
SELECT district_name, count(*) AS vehicle_count,
    count(*) FILTER (WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')) AS ev_count
FROM vehicles
WHERE district_name IS NULL
   OR district_name NOT IN (SELECT upper(trim(tla_name_key)) FROM regions WHERE tla_name_key IS NOT NULL)
GROUP BY district_name"""

EV_SHARE_BY_REGION_MONTH_SQL = _with(VEHICLES, CURRENT_VEHICLES) + """
SELECT upper(trim(district_name)) AS tla_name, first_registration_month_date AS month_date,
    count(*) AS vehicle_count,
    count(*) FILTER (WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')) AS ev_count,
    count(*) FILTER (WHERE motive_power = 'ELECTRIC') AS bev_count,
    count(*) FILTER (WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')) / count(*) AS ev_share
FROM current_vehicles
WHERE district_name IS NOT NULL AND first_registration_month_date IS NOT NULL
GROUP BY 1, 2"""

FLEET_MIX_BY_REGION_YEAR_SQL = _with(VEHICLES, CURRENT_VEHICLES) + """
SELECT district_name, CAST(year(first_registration_month_date) AS INTEGER) AS registration_year, motive_power,
    count(*) AS vehicle_count,
    count(*) / sum(count(*)) OVER (PARTITION BY district_name, year(first_registration_month_date)) AS share_of_region_year
FROM current_vehicles
GROUP BY district_name, year(first_registration_month_date), motive_power"""

EV_MODEL_POPULARITY_SQL = _with(VEHICLES, CURRENT_VEHICLES) + """
SELECT registration_year, rank, make, model, ev_count, bev_count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY registration_year ORDER BY ev_count DESC, make, model) AS INTEGER) AS rank
    FROM (
        SELECT CAST(year(first_registration_month_date) AS INTEGER) AS registration_year,
            trim(vehicle_make) AS make, trim(vehicle_model) AS model,
            count(*) AS ev_count, count(*) FILTER (WHERE motive_power = 'ELECTRIC') AS bev_count
        FROM current_vehicles
        WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID') AND first_registration_month_date IS NOT NULL
          AND coalesce(trim(vehicle_make), '') <> '' AND coalesce(trim(vehicle_model), '') <> ''
        GROUP BY 1, 2, 3
    )
) WHERE rank <= 10"""

OPERATOR_CONNECTOR_SHARE_SQL = _with(STATIONS, CURRENT_STATIONS, connectors(src="current_stations")) + """
SELECT coalesce(upper(trim(s.station_operator)), 'UNKNOWN') AS operator_key,
    count(*) AS station_count,
    CAST(coalesce(sum(o.n), 0) AS BIGINT) AS operative_group_count,
    CAST(coalesce(sum(o.kw), 0) AS BIGINT) AS operative_kw,
    count(*) / (SELECT count(*) FROM current_stations) AS station_share
FROM current_stations s
LEFT JOIN (SELECT station_id, count(*) AS n, sum(power_kw) AS kw FROM connectors
           WHERE connector_status = 'OPERATIVE' GROUP BY station_id) o ON o.station_id = s.station_id
GROUP BY 1"""

STATION_DENSITY_GRID_SQL = _with(STATIONS, CURRENT_STATIONS, connectors(src="current_stations")) + """
SELECT CAST(floor(point_lon * 10) / 10 AS DECIMAL(5, 1)) AS cell_lon,
    CAST(floor(point_lat * 10) / 10 AS DECIMAL(5, 1)) AS cell_lat,
    count(*) AS station_count,
    CAST(coalesce(sum(o.n), 0) AS BIGINT) AS operative_groups
FROM current_stations s
LEFT JOIN (SELECT station_id, count(*) AS n FROM connectors WHERE connector_status = 'OPERATIVE' GROUP BY station_id) o
    ON o.station_id = s.station_id
WHERE point_lon IS NOT NULL AND point_lat IS NOT NULL
GROUP BY 1, 2"""

PLAIN_SQL.update(
    {
        "upsert_vehicle_register": UPSERT_VEHICLE_REGISTER_SQL,
        "upsert_station_feed": UPSERT_STATION_FEED_SQL,
        "quarantine_station_records": QUARANTINE_STATION_RECORDS_SQL,
        "vehicle_duplicate_report": VEHICLE_DUPLICATE_REPORT_SQL,
        "registration_lateness_profile": REGISTRATION_LATENESS_PROFILE_SQL,
        "unparsed_connector_groups": UNPARSED_CONNECTOR_GROUPS_SQL,
        "unmatched_vehicle_regions": UNMATCHED_VEHICLE_REGIONS_SQL,
        "ev_share_by_region_month": EV_SHARE_BY_REGION_MONTH_SQL,
        "fleet_mix_by_region_year": FLEET_MIX_BY_REGION_YEAR_SQL,
        "ev_model_popularity": EV_MODEL_POPULARITY_SQL,
        "operator_connector_share": OPERATOR_CONNECTOR_SHARE_SQL,
        "station_density_grid": STATION_DENSITY_GRID_SQL,
    }
)


# Demand priced under the assumption rows of a CTE called ``params``
# (scenario_id, cap, fac, dist, rng, eff, share).
DEMAND_PRICED = r"""
demand_priced AS (
    SELECT p.scenario_id, c.tla_name, c.month_date,
        c.new_bev, c.new_phev, c.cum_bev, c.cum_phev, p.cap, p.fac, p.dist, p.rng, p.eff, p.share,
        (CAST(c.cum_bev AS HUGEINT) * 10000 + CAST(c.cum_phev AS HUGEINT) * CAST(p.fac * 10000 AS HUGEINT))
            * CAST(p.cap * 100 AS HUGEINT) * CAST(p.dist * 100 AS HUGEINT) * CAST(p.share * 10000 AS HUGEINT) * 100 AS est_num,
        (CAST(c.new_bev AS HUGEINT) * 10000 + CAST(c.new_phev AS HUGEINT) * CAST(p.fac * 10000 AS HUGEINT))
            * CAST(p.cap * 100 AS HUGEINT) * CAST(p.dist * 100 AS HUGEINT) * CAST(p.share * 10000 AS HUGEINT) * 100 AS new_num,
        CAST(p.rng * 100 AS HUGEINT) * CAST(p.eff * 10000 AS HUGEINT) * 1000000 AS den
    FROM demand_counts c, params p
), scenario_demand AS (
    SELECT scenario_id, tla_name, month_date,
        CAST(new_bev AS INTEGER) AS new_bev_count, CAST(new_phev AS INTEGER) AS new_phev_count,
        CAST(cum_bev AS INTEGER) AS cumulative_bev_count, CAST(cum_phev AS INTEGER) AS cumulative_phev_count,
        CAST(cum_bev + cum_phev * fac AS DECIMAL(20, 4)) AS cumulative_bev_equivalent_count,
        CASE WHEN den = 0 THEN
                 CASE WHEN cum_bev + cum_phev > 0 AND new_bev + new_phev = cum_bev + cum_phev THEN NULL
                      ELSE CAST(0 AS DECIMAL(24, 2)) END
             ELSE CAST(CAST((2 * new_num + den) // (2 * den) AS DECIMAL(38, 0)) / 100 AS DECIMAL(24, 2)) END AS new_ev_demand_kwh,
        CASE WHEN den = 0 THEN CAST(0 AS DECIMAL(24, 2))
             ELSE CAST(CAST((2 * est_num + den) // (2 * den) AS DECIMAL(38, 0)) / 100 AS DECIMAL(24, 2)) END AS estimated_ev_demand_kwh,
        CAST(cap AS DECIMAL(10, 2)) AS assumed_bev_battery_capacity_kwh,
        CAST(fac AS DECIMAL(10, 4)) AS assumed_phev_capacity_factor,
        CAST(dist AS DECIMAL(10, 2)) AS assumed_monthly_distance_km,
        CAST(rng AS DECIMAL(10, 2)) AS assumed_range_per_charge_km,
        CAST(eff AS DECIMAL(10, 4)) AS assumed_charging_efficiency,
        CAST(share AS DECIMAL(10, 4)) AS assumed_public_charging_share
    FROM demand_priced
)"""

SCENARIO_PARAMS = r"""
params AS (
    SELECT scenario_id, bev_battery_capacity_kwh AS cap, phev_capacity_factor AS fac,
        monthly_distance_km AS dist, range_per_charge_km AS rng, charging_efficiency AS eff,
        public_charging_share AS share
    FROM demand_assumptions
)"""


def fixed_params(cap, fac, dist, rng, eff, share) -> str:
    return f"""
params AS (
    SELECT CAST(0 AS BIGINT) AS scenario_id, CAST({cap} AS DECIMAL(10, 2)) AS cap, CAST({fac} AS DECIMAL(10, 4)) AS fac,
        CAST({dist} AS DECIMAL(10, 2)) AS dist, CAST({rng} AS DECIMAL(10, 2)) AS rng,
        CAST({eff} AS DECIMAL(10, 4)) AS eff, CAST({share} AS DECIMAL(10, 4)) AS share
)"""


_DEMAND_COLS = """tla_name, month_date, new_bev_count, new_phev_count, cumulative_bev_count, cumulative_phev_count,
    cumulative_bev_equivalent_count, new_ev_demand_kwh, estimated_ev_demand_kwh,
    assumed_bev_battery_capacity_kwh, assumed_phev_capacity_factor, assumed_monthly_distance_km,
    assumed_range_per_charge_km, assumed_charging_efficiency, assumed_public_charging_share"""

SCENARIO_DEMAND_SQL = _with(VEHICLES, STATIONS, DEMAND, SCENARIO_PARAMS, DEMAND_PRICED) + f"""
SELECT scenario_id, {_DEMAND_COLS} FROM scenario_demand"""

_CUTOFF = "TIMESTAMPTZ '2022-06-30 23:59:59+00'"

DEMAND_AS_OF_LOAD_CUTOFF_SQL = _with(
    VEHICLES.replace("FROM motor_vehicle_raw", f"FROM motor_vehicle_raw WHERE loaded_at <= {_CUTOFF}"),
    STATIONS.replace("FROM charging_station", f"FROM charging_station WHERE loaded_at <= {_CUTOFF}"),
    DEMAND,
    fixed_params("61.30", "0.5", "800", "400", "0.90", "1.0"),
    DEMAND_PRICED,
) + f"""
SELECT {_DEMAND_COLS} FROM scenario_demand"""

_RATE_INPUTS = (*_BASE, ASSIGNMENTS, connectors(), SPINE, supply(), DEMAND)

SCENARIO_SUPPLY_DEMAND_RATE_SQL = _with(*_RATE_INPUTS, SCENARIO_PARAMS, DEMAND_PRICED) + "," + r"""
sc_regions AS (
    SELECT DISTINCT upper(trim(tla_name_key)) AS tla_name FROM regions WHERE tla_name_key IS NOT NULL
), sc_d AS (
    SELECT scenario_id, upper(trim(tla_name)) AS tla_name, month_date,
        CAST(sum(coalesce(estimated_ev_demand_kwh, 0)) AS DECIMAL(24, 2)) AS v
    FROM scenario_demand WHERE tla_name IS NOT NULL AND month_date IS NOT NULL GROUP BY 1, 2, 3
), sc_s AS (
    SELECT upper(trim(tla_name)) AS tla_name, month_date,
        CAST(sum(coalesce(monthly_theoretical_output_kwh, 0)) AS DECIMAL(24, 2)) AS v
    FROM supply WHERE tla_name IS NOT NULL AND month_date IS NOT NULL GROUP BY 1, 2
), sc_bounds AS (
    SELECT d.scenario_id,
        CASE WHEN d.lo IS NOT NULL AND s.lo IS NOT NULL THEN greatest(d.lo, s.lo) END AS lo,
        CASE WHEN d.lo IS NOT NULL AND s.lo IS NOT NULL THEN least(d.hi, s.hi) END AS hi
    FROM (SELECT scenario_id, min(month_date) lo, max(month_date) hi FROM sc_d GROUP BY 1) d,
         (SELECT min(month_date) lo, max(month_date) hi FROM sc_s) s
), sc_months AS (
    SELECT DISTINCT b.scenario_id, u.month_date
    FROM (SELECT scenario_id, month_date FROM sc_d
          UNION ALL SELECT p.scenario_id, s.month_date FROM sc_s s, params p) u
    JOIN sc_bounds b ON b.scenario_id = u.scenario_id AND u.month_date BETWEEN b.lo AND b.hi
), sc_joined AS (
    SELECT m.scenario_id, r.tla_name, m.month_date, coalesce(d.v, 0) AS dem, coalesce(s.v, 0) AS sup
    FROM sc_regions r CROSS JOIN sc_months m
    LEFT JOIN sc_d d ON d.scenario_id = m.scenario_id AND d.tla_name = r.tla_name AND d.month_date = m.month_date
    LEFT JOIN sc_s s ON s.tla_name = r.tla_name AND s.month_date = m.month_date
)
SELECT scenario_id, md5(tla_name || '|' || strftime(month_date, '%Y-%m-%d')) AS rate_sk, tla_name, month_date,
    CAST(dem AS DECIMAL(24, 2)) AS estimated_ev_demand_kwh,
    CAST(sup AS DECIMAL(24, 2)) AS monthly_theoretical_output_kwh,
    CAST(sup - dem AS DECIMAL(25, 2)) AS supply_demand_gap_kwh,
    CASE WHEN dem > 0 THEN CAST(CAST(
        (CAST(sup * 100 AS HUGEINT) * 1000000 * 2 + CAST(dem * 100 AS HUGEINT)) // (2 * CAST(dem * 100 AS HUGEINT))
        AS DECIMAL(38, 0)) / 1000000 AS DECIMAL(18, 6)) END AS connector_output_to_ev_input_rate
FROM sc_joined"""

REBUILD_WITH_ASSUMPTIONS_SQL = _with(
    *_RATE_INPUTS,
    fixed_params("75.00", "0.4500", "1000.00", "450.00", "0.8800", "0.8000"),
    DEMAND_PRICED,
    rate(name="alt_rate", d="scenario_demand"),
) + _RATE_SELECT.format(name="alt_rate")

DIM_EV_COLS = """vehicle_id, ev_type, upper(trim(tla_name)) AS tla_name, first_registration_month_date,
    CAST(year(first_registration_month_date) AS INTEGER) AS first_registration_year,
    CAST(month(first_registration_month_date) AS INTEGER) AS first_registration_month,
    CAST(p.cap AS DECIMAL(10, 2)) AS assumed_bev_battery_capacity_kwh,
    CAST(p.fac AS DECIMAL(10, 4)) AS assumed_phev_capacity_factor,
    CAST(p.dist AS DECIMAL(10, 2)) AS assumed_monthly_distance_km,
    CAST(p.rng AS DECIMAL(10, 2)) AS assumed_range_per_charge_km,
    CAST(CASE WHEN ev_type = 'PHEV' THEN p.fac ELSE 1 END AS DECIMAL(10, 4)) AS vehicle_capacity_factor,
    CAST(CASE WHEN ev_type = 'PHEV' THEN p.cap * p.fac ELSE p.cap END AS DECIMAL(10, 2)) AS assumed_battery_capacity_kwh"""

SELECTED_EVS = r"""
selected_evs AS (
    SELECT vehicle_id, district_name AS tla_name, first_registration_month_date, motive_power,
        CASE motive_power WHEN 'ELECTRIC' THEN 'BEV' ELSE 'PHEV' END AS ev_type
    FROM vehicles WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')
)"""

DIM_EV_SQL = _with(VEHICLES, SELECTED_EVS, fixed_params("61.30", "0.5", "800", "400", "0.90", "1.0")) + f"""
SELECT {DIM_EV_COLS} FROM selected_evs, params p WHERE vehicle_id IS NOT NULL"""

SCENARIO_DIM_EV_SQL = _with(VEHICLES, SELECTED_EVS, SCENARIO_PARAMS) + f"""
SELECT p.scenario_id, {DIM_EV_COLS} FROM selected_evs, params p WHERE vehicle_id IS NOT NULL"""

EV_GROWTH_MONTH_OVER_MONTH_SQL = _with(VEHICLES, STATIONS, DEMAND) + """
SELECT d.tla_name, d.month_date,
    CAST(d.cumulative_bev_count + d.cumulative_phev_count AS BIGINT) AS ev_fleet,
    CAST(p.cumulative_bev_count + p.cumulative_phev_count AS BIGINT) AS previous_fleet,
    CAST(d.new_bev_count + d.new_phev_count AS BIGINT) AS new_evs,
    CASE WHEN p.cumulative_bev_count + p.cumulative_phev_count <> 0 THEN
        ((d.cumulative_bev_count + d.cumulative_phev_count) - (p.cumulative_bev_count + p.cumulative_phev_count))
        / (p.cumulative_bev_count + p.cumulative_phev_count) END AS growth
FROM demand d
LEFT JOIN demand p ON p.tla_name = d.tla_name AND p.month_date = CAST(d.month_date - INTERVAL 1 MONTH AS DATE)"""

YEARLY_SUPPLY_DEMAND_ROLLUP_SQL = _with(*_RATE_INPUTS, rate()) + """
SELECT level, tla_name, year, month_rows, demand_kwh, supply_kwh,
    CASE WHEN demand_kwh > 0 THEN CAST(CAST(
        (CAST(supply_kwh * 100 AS HUGEINT) * 1000000 * 2 + CAST(demand_kwh * 100 AS HUGEINT))
        // (2 * CAST(demand_kwh * 100 AS HUGEINT)) AS DECIMAL(38, 0)) / 1000000 AS DECIMAL(18, 6)) END AS ratio
FROM (
    SELECT CASE WHEN grouping(tla_name) = 1 THEN 'all' WHEN grouping(year(month_date)) = 1 THEN 'region' ELSE 'region_year' END AS level,
        tla_name, CAST(year(month_date) AS INTEGER) AS year, count(*) AS month_rows,
        CAST(sum(estimated_ev_demand_kwh) AS DECIMAL(30, 2)) AS demand_kwh,
        CAST(sum(monthly_theoretical_output_kwh) AS DECIMAL(30, 2)) AS supply_kwh
    FROM rate
    GROUP BY ROLLUP (tla_name, year(month_date))
) WHERE month_rows > 0"""

PLAIN_SQL.update(
    {
        "scenario_demand": SCENARIO_DEMAND_SQL,
        "demand_as_of_load_cutoff": DEMAND_AS_OF_LOAD_CUTOFF_SQL,
        "scenario_supply_demand_rate": SCENARIO_SUPPLY_DEMAND_RATE_SQL,
        "rebuild_with_assumptions": REBUILD_WITH_ASSUMPTIONS_SQL,
        "dim_ev": DIM_EV_SQL,
        "scenario_dim_ev": SCENARIO_DIM_EV_SQL,
        "ev_growth_month_over_month": EV_GROWTH_MONTH_OVER_MONTH_SQL,
        "yearly_supply_demand_rollup": YEARLY_SUPPLY_DEMAND_ROLLUP_SQL,
        "build_charging_mart": FCT_MISMATCH_SQL,
        "stream_station_feed": UPSERT_STATION_FEED_SQL,
    }
)


def _check_rows(model: str, table: str, rules: list[tuple]) -> str:
    """One SELECT per declared check of ``table`` (a CTE name), unioned."""
    parts = []
    for rule in rules:
        col, kind = rule[0], rule[1]
        head = f"SELECT '{model}' AS model, '{col}' AS column_name, '{kind}' AS rule, "
        if kind == "not_null":
            parts.append(head + f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS failures FROM {table}")
        elif kind == "unique":
            parts.append(
                head + f"CAST((SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
                f"GROUP BY {col} HAVING count(*) > 1)) AS BIGINT) AS failures"
            )
        elif kind == "accepted_values":
            values = ", ".join(repr(v) if isinstance(v, str) else str(v) for v in rule[2])
            parts.append(
                head + f"CAST(count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({values})) "
                f"AS BIGINT) AS failures FROM {table}"
            )
        else:
            parent, pcol = rule[2], rule[3]
            parts.append(
                head + f"CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN "
                f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS failures FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _nn(*cols):
    return [(c, "not_null") for c in cols]


def _uq(*cols):
    return [(c, "unique") for c in cols]


_FLAGS = r"""
flags AS (
    SELECT connector_config_id, first_operational_month,
        CASE WHEN connector_status = 'OPERATIVE' THEN 1 ELSE 0 END AS active_connector,
        CASE WHEN connector_status = 'INOPERATIVE' THEN 1 ELSE 0 END AS negative_connector,
        CASE WHEN connector_status = 'UNKNOWN' THEN 1 ELSE 0 END AS unknown_status
    FROM connectors
)"""

_DIM_CONNECTOR = r"""
dim_connector AS (
    SELECT md5(c.connector_config_id) AS connector_key, c.*, a.station_global_id, a.tla_name_key
    FROM connectors c LEFT JOIN assignments a ON c.station_id = a.station_id
)"""

_DIM_EV = (
    r"""
dim_ev AS (
    SELECT """
    + DIM_EV_COLS
    + r"""
    FROM selected_evs, (SELECT CAST(61.30 AS DECIMAL(10, 2)) AS cap, CAST(0.5 AS DECIMAL(10, 4)) AS fac,
        CAST(800 AS DECIMAL(10, 2)) AS dist, CAST(400 AS DECIMAL(10, 2)) AS rng) p
    WHERE vehicle_id IS NOT NULL
)"""
)

_FULL_SPINE = r"""
full_spine AS (
    SELECT month_date, last_day(month_date) AS month_end_date,
        year(month_date) * 100 + month(month_date) AS month_key,
        year(month_date) AS year_number, month(month_date) AS month_number
    FROM spine
)"""

_DEMAND_OUT = r"""
demand_out AS (
    SELECT *, CAST(61.30 AS DECIMAL(10, 2)) AS assumed_bev_battery_capacity_kwh,
        CAST(0.5 AS DECIMAL(10, 4)) AS assumed_phev_capacity_factor,
        CAST(800 AS DECIMAL(10, 2)) AS assumed_monthly_distance_km,
        CAST(400 AS DECIMAL(10, 2)) AS assumed_range_per_charge_km,
        CAST(0.90 AS DECIMAL(10, 4)) AS assumed_charging_efficiency,
        CAST(1.0 AS DECIMAL(10, 4)) AS assumed_public_charging_share
    FROM demand
)"""

_ALL_INPUTS = (
    *_RATE_INPUTS, rate(), _FLAGS, _DIM_CONNECTOR, SELECTED_EVS, _DIM_EV, _FULL_SPINE, _DEMAND_OUT
)

CHECKS = {
    "station_quality_checks": (
        "stage_charging_stations", "stations",
        _nn("station_id", "latitude", "longitude", "first_operation_date", "station_global_id",
            "first_operational_month", "point_lon") + _uq("station_id", "station_global_id"),
    ),
    "vehicle_quality_checks": ("stage_vehicle_register", "vehicles", _nn("vehicle_id") + _uq("vehicle_id")),
    "connector_quality_checks": (
        "explode_connector_groups", "connectors",
        _nn("connector_config_id", "station_id", "first_operational_month", "connector_group_number",
            "connector_raw", "current_type", "power_kw", "connector_type", "connector_status",
            "connector_count") + _uq("connector_config_id"),
    ),
    "status_flag_quality_checks": (
        "connector_status_flags", "flags",
        _nn("connector_config_id", "first_operational_month", "active_connector", "negative_connector",
            "unknown_status") + _uq("connector_config_id")
        + [(c, "accepted_values", [0, 1]) for c in ("active_connector", "negative_connector", "unknown_status")],
    ),
    "region_assignment_quality_checks": (
        "assign_station_regions", "assignments",
        _nn("station_id", "station_global_id", "mapping_status") + _uq("station_id", "station_global_id")
        + [("mapping_status", "accepted_values", ["MATCHED", "UNMATCHED"]),
           ("tla_code", "relationships", "regions", "tla_code")],
    ),
    "ev_quality_checks": (
        "select_evs", "selected_evs",
        _nn("vehicle_id", "first_registration_month_date", "ev_type") + _uq("vehicle_id")
        + [("motive_power", "accepted_values", ["ELECTRIC", "PLUGIN PETROL HYBRID"]),
           ("ev_type", "accepted_values", ["BEV", "PHEV"])],
    ),
    "spine_quality_checks": (
        "month_spine", "full_spine",
        _nn("month_date", "month_end_date", "month_key", "year_number", "month_number")
        + _uq("month_date", "month_end_date", "month_key")
        + [("month_number", "accepted_values", list(range(1, 13)))],
    ),
    "supply_quality_checks": (
        "monthly_supply", "supply",
        _nn("tla_name", "month_date", "station_count", "active_connector_count", "monthly_theoretical_output_kwh"),
    ),
    "demand_quality_checks": (
        "monthly_demand", "demand_out",
        _nn("tla_name", "month_date", "new_bev_count", "new_phev_count", "cumulative_bev_count",
            "cumulative_phev_count", "cumulative_bev_equivalent_count", "new_ev_demand_kwh",
            "estimated_ev_demand_kwh", "assumed_bev_battery_capacity_kwh", "assumed_phev_capacity_factor",
            "assumed_monthly_distance_km", "assumed_range_per_charge_km", "assumed_charging_efficiency",
            "assumed_public_charging_share"),
    ),
    "rate_quality_checks": ("supply_demand_rate", "rate", _nn("rate_sk", "tla_name", "month_date") + _uq("rate_sk")),
    "dim_connector_quality_checks": (
        "dim_connector", "dim_connector",
        _nn("connector_key", "connector_config_id", "station_id") + _uq("connector_key", "connector_config_id"),
    ),
    "dim_ev_quality_checks": (
        "dim_ev", "dim_ev",
        _nn("vehicle_id", "ev_type", "first_registration_month_date", "first_registration_year",
            "first_registration_month", "assumed_bev_battery_capacity_kwh", "assumed_phev_capacity_factor",
            "assumed_monthly_distance_km", "assumed_range_per_charge_km", "vehicle_capacity_factor",
            "assumed_battery_capacity_kwh") + _uq("vehicle_id") + [("ev_type", "accepted_values", ["BEV", "PHEV"])],
    ),
}

for _name, (_model, _table, _rules) in CHECKS.items():
    if _name == "spine_quality_checks":
        continue
    PLAIN_SQL[_name] = _with(*_ALL_INPUTS) + "\n" + _check_rows(_model, _table, _rules)

DATA_QUALITY_REPORT_SQL = (
    _with(*_ALL_INPUTS)
    + "\nSELECT *, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_check_rows(m, t, r) for m, t, r in CHECKS.values())
    + "\n)"
)
PLAIN_SQL["data_quality_report"] = DATA_QUALITY_REPORT_SQL


# Region assignment of the current station table.
CURRENT_ASSIGNMENTS = (
    ASSIGNMENTS.replace("FROM stations", "FROM current_stations")
    .replace("station_points", "cur_points")
    .replace("edge_tests", "cur_edge_tests")
    .replace("covered_rows", "cur_covered_rows")
    .replace("covered AS", "cur_covered AS")
    .replace("FROM covered", "FROM cur_covered")
    .replace("assignments AS", "cur_assignments AS")
)

_CURRENT_GEO = (STATIONS, CURRENT_STATIONS, REGIONS, CURRENT_ASSIGNMENTS, connectors(src="current_stations"))

MEDIAN_OPERATIVE_POWER_BY_REGION_SQL = _with(*_CURRENT_GEO) + """
SELECT coalesce(a.tla_name_key, 'UNMATCHED') AS region, count(*) AS value_count,
    min(c.power_kw) AS min_kw, CAST(median(c.power_kw) AS DOUBLE) AS median_kw, max(c.power_kw) AS max_kw
FROM connectors c LEFT JOIN cur_assignments a ON a.station_id = c.station_id
WHERE c.connector_status = 'OPERATIVE' AND c.power_kw IS NOT NULL
GROUP BY 1"""

CONNECTOR_TYPE_MIX_BY_REGION_SQL = _with(*_CURRENT_GEO) + """
SELECT coalesce(a.tla_name_key, 'UNMATCHED') AS region, c.current_type, c.connector_type,
    count(*) AS group_count, CAST(sum(coalesce(c.connector_count, 1)) AS BIGINT) AS connector_total
FROM connectors c LEFT JOIN cur_assignments a ON a.station_id = c.station_id
GROUP BY 1, 2, 3"""

STATION_OPENINGS_BY_REGION_YEAR_SQL = _with(*_CURRENT_GEO) + """
SELECT region, opening_year, new_stations,
    CAST(sum(new_stations) OVER (PARTITION BY region ORDER BY opening_year) AS BIGINT) AS stations_to_date
FROM (
    SELECT coalesce(a.tla_name_key, 'UNMATCHED') AS region, CAST(year(s.first_operation_date) AS INTEGER) AS opening_year,
        count(DISTINCT s.station_id) AS new_stations
    FROM current_stations s LEFT JOIN cur_assignments a ON a.station_id = s.station_id
    WHERE s.first_operation_date IS NOT NULL
    GROUP BY 1, 2
)"""

NEAREST_STATION_DISTANCE_SQL = _with(STATIONS, CURRENT_STATIONS) + """
SELECT station_id, nearest_station_id, distance_km FROM (
    SELECT a.station_id, b.station_id AS nearest_station_id,
        2 * 6371.0088 * asin(least(1.0, sqrt(
            pow(sin((radians(CAST(b.point_lat AS DOUBLE)) - radians(CAST(a.point_lat AS DOUBLE))) / 2), 2)
            + cos(radians(CAST(a.point_lat AS DOUBLE))) * cos(radians(CAST(b.point_lat AS DOUBLE)))
              * pow(sin((radians(CAST(b.point_lon AS DOUBLE)) - radians(CAST(a.point_lon AS DOUBLE))) / 2), 2)))) AS distance_km
    FROM current_stations a JOIN current_stations b ON a.station_id <> b.station_id
    WHERE a.point_lon IS NOT NULL AND b.point_lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY distance_km, b.station_id) = 1
)"""

CONNECTOR_STATUS_CHANGES_SQL = _with(
    STATIONS.replace("FROM charging_station", "FROM (SELECT DISTINCT station_cols, loaded_at FROM charging_station)")
) + r""",
ordered AS (
    SELECT station_id, loaded_at, connector_list_raw,
        row_number() OVER (PARTITION BY station_id ORDER BY loaded_at, station_cols) AS rec
    FROM stations WHERE station_id IS NOT NULL
), parts AS (
    SELECT *, string_split(connector_list_raw, '},{') AS p FROM ordered WHERE connector_list_raw IS NOT NULL
), g AS (
    SELECT station_id, loaded_at, rec, pos,
        upper(nullif(trim(replace(lower(split_part(trim(trim(p[pos]), '{}'), ',', 4)), 'status:', '')), '')) AS status
    FROM parts, unnest(range(1, len(p) + 1)) AS t(pos)
)
SELECT c.station_id, CAST(c.pos AS INTEGER) AS connector_group_number, c.loaded_at,
    p.loaded_at AS previous_loaded_at, p.status AS previous_status, c.status AS new_status
FROM g c JOIN g p ON p.station_id = c.station_id AND p.rec = c.rec - 1 AND p.pos = c.pos
WHERE c.status IS DISTINCT FROM p.status"""

STREAM_VEHICLE_REGISTER_SQL = _with(VEHICLES, CURRENT_VEHICLES) + """
SELECT district_name AS tla_name, first_registration_month_date AS month_date,
    count(*) FILTER (WHERE motive_power = 'ELECTRIC') AS bev_count,
    count(*) FILTER (WHERE motive_power = 'PLUGIN PETROL HYBRID') AS phev_count
FROM current_vehicles
WHERE motive_power IN ('ELECTRIC', 'PLUGIN PETROL HYBRID')
  AND district_name IS NOT NULL AND first_registration_month_date IS NOT NULL
GROUP BY 1, 2"""

PLAIN_SQL.update(
    {
        "median_operative_power_by_region": MEDIAN_OPERATIVE_POWER_BY_REGION_SQL,
        "connector_type_mix_by_region": CONNECTOR_TYPE_MIX_BY_REGION_SQL,
        "station_openings_by_region_year": STATION_OPENINGS_BY_REGION_YEAR_SQL,
        "nearest_station_distance": NEAREST_STATION_DISTANCE_SQL,
        "connector_status_changes": CONNECTOR_STATUS_CHANGES_SQL,
        "stream_vehicle_register": STREAM_VEHICLE_REGISTER_SQL,
    }
)
