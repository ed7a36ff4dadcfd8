-- One-hot status flags of every connector group.
WITH j AS (
    SELECT CASE WHEN json_valid(station_cols) THEN station_cols END AS s FROM charging_station
), st AS (
    SELECT
        TRY_CAST(TRY_CAST(json_extract_string(s, '$.OBJECTID') AS DECIMAL(38, 0)) AS BIGINT) AS station_id,
        nullif(trim(json_extract_string(s, '$.dateFirstOperational')), '') AS d,
        nullif(trim(json_extract_string(s, '$.connectorsList')), '') AS list
    FROM j
), st2 AS (
    SELECT station_id,
        CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(date_trunc('month', CAST(try_strptime(d, '%d/%m/%Y') AS DATE)) AS DATE) END AS first_operational_month,
        string_split(list, '},{') AS parts
    FROM st WHERE list IS NOT NULL
), g AS (
    SELECT station_id, first_operational_month, pos,
        upper(nullif(trim(replace(lower(split_part(trim(trim(parts[pos]), '{}'), ',', 4)), 'status:', '')), '')) AS status
    FROM st2, unnest(range(1, len(parts) + 1)) AS t(pos)
)
SELECT
    CAST(station_id AS VARCHAR) || '-' || CAST(pos AS VARCHAR) AS connector_config_id,
    first_operational_month,
    CASE WHEN status = 'OPERATIVE' THEN 1 ELSE 0 END AS active_connector,
    CASE WHEN status = 'INOPERATIVE' THEN 1 ELSE 0 END AS negative_connector,
    CASE WHEN status = 'UNKNOWN' THEN 1 ELSE 0 END AS unknown_status
FROM g
