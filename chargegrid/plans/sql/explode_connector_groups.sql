-- One typed row per packed connector group.
WITH j AS (
    SELECT CASE WHEN json_valid(station_cols) THEN station_cols END AS s FROM charging_station
), st AS (
    SELECT
        TRY_CAST(TRY_CAST(json_extract_string(s, '$.OBJECTID') AS DECIMAL(38, 0)) AS BIGINT) AS station_id,
        nullif(trim(json_extract_string(s, '$.dateFirstOperational')), '') AS d,
        nullif(trim(json_extract_string(s, '$.connectorsList')), '') AS list
    FROM j
), st2 AS (
    SELECT station_id, list,
        CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(date_trunc('month', CAST(try_strptime(d, '%d/%m/%Y') AS DATE)) AS DATE) END AS first_operational_month,
        string_split(list, '},{') AS parts
    FROM st WHERE list IS NOT NULL
), g AS (
    SELECT station_id, first_operational_month, pos,
        trim(trim(parts[pos]), '{}') AS connector_raw
    FROM st2, unnest(range(1, len(parts) + 1)) AS t(pos)
)
SELECT
    CAST(station_id AS VARCHAR) || '-' || CAST(pos AS VARCHAR) AS connector_config_id,
    station_id,
    first_operational_month,
    CAST(pos AS INTEGER) AS connector_group_number,
    connector_raw,
    nullif(trim(split_part(connector_raw, ',', 1)), '') AS current_type,
    TRY_CAST(TRY_CAST(trim(replace(lower(trim(split_part(connector_raw, ',', 2))), 'kw', '')) AS DECIMAL(38, 0)) AS BIGINT) AS power_kw,
    nullif(trim(split_part(connector_raw, ',', 3)), '') AS connector_type,
    upper(nullif(trim(replace(lower(split_part(connector_raw, ',', 4)), 'status:', '')), '')) AS connector_status,
    TRY_CAST(TRY_CAST(trim(replace(lower(trim(split_part(connector_raw, ',', 5))), 'count:', '')) AS DECIMAL(38, 0)) AS BIGINT) AS connector_count
FROM g
