-- Typed station rows read from the JSON feed.
WITH j AS (
    SELECT CASE WHEN json_valid(station_cols) THEN station_cols END AS s FROM charging_station
), f AS (
    SELECT
        json_extract_string(s, '$.OBJECTID') AS objectid,
        nullif(trim(json_extract_string(s, '$.latitude')), '') AS lat,
        nullif(trim(json_extract_string(s, '$.longitude')), '') AS lon,
        nullif(trim(json_extract_string(s, '$.dateFirstOperational')), '') AS d,
        nullif(trim(json_extract_string(s, '$.NAME')), '') AS station_name,
        nullif(trim(json_extract_string(s, '$.OPERATOR')), '') AS station_operator,
        nullif(trim(json_extract_string(s, '$.OWNER')), '') AS station_owner,
        nullif(trim(json_extract_string(s, '$.ADDRESS')), '') AS station_address,
        lower(nullif(trim(json_extract_string(s, '$.is24Hours')), '')) AS b24,
        nullif(trim(json_extract_string(s, '$.carParkCount')), '') AS carparks,
        lower(nullif(trim(json_extract_string(s, '$.hasCarparkCost')), '')) AS bcarpark,
        nullif(trim(json_extract_string(s, '$.maxTimeLimit')), '') AS station_maxtimelimit,
        lower(nullif(trim(json_extract_string(s, '$.hasTouristAttraction')), '')) AS btourist,
        lower(nullif(trim(json_extract_string(s, '$.hasChargingCost')), '')) AS bcharging,
        upper(trim(json_extract_string(s, '$.GlobalID'))) AS station_global_id,
        json_extract_string(s, '$.numberOfConnectors') AS nconn,
        nullif(trim(json_extract_string(s, '$.connectorsList')), '') AS connector_list_raw
    FROM j
), typed AS (
    SELECT
        TRY_CAST(TRY_CAST(objectid AS DECIMAL(38, 0)) AS BIGINT) AS station_id,
        TRY_CAST(lat AS DECIMAL(10, 6)) AS latitude,
        TRY_CAST(lon AS DECIMAL(10, 6)) AS longitude_raw,
        CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS first_operation_date,
        station_name, station_operator, station_owner, station_address,
        CASE WHEN b24 IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE WHEN b24 IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS station_is24hours,
        TRY_CAST(TRY_CAST(carparks AS DECIMAL(38, 0)) AS BIGINT) AS station_carparkcount,
        CASE WHEN bcarpark IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE WHEN bcarpark IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS station_hascarparkcost,
        station_maxtimelimit,
        CASE WHEN btourist IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE WHEN btourist IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS station_hastouristattraction,
        CASE WHEN bcharging IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE WHEN bcharging IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE END AS station_haschargingcost,
        station_global_id,
        TRY_CAST(TRY_CAST(nconn AS DECIMAL(38, 0)) AS BIGINT) AS connector_count,
        connector_list_raw
    FROM f
), repaired AS (
    SELECT *,
        CASE WHEN station_id = 160478 AND longitude_raw = 76.088402 THEN CAST(176.088402 AS DECIMAL(10, 6)) ELSE longitude_raw END AS longitude,
        CAST(date_trunc('month', first_operation_date) AS DATE) AS first_operational_month
    FROM typed
)
SELECT *,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN longitude END AS point_lon,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN latitude END AS point_lat
FROM repaired
