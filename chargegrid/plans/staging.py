"""Staging: type the three raw feeds.

Each feed keeps one row per raw row (no filter, repeats kept); dirty values
become NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.config import LONGITUDE_REPAIR
from chargegrid.functions import (
    clean,
    day_first_date,
    lenient_boolean,
    lenient_decimal,
    lenient_integer,
    month_from_parts,
    upper_clean,
)
from chargegrid.functions.wkt import parse_polygons, polygons_valid
from chargegrid.sources.schemas import STATION_JSON

STATION_COLUMNS = [
    "station_id",
    "latitude",
    "longitude_raw",
    "first_operation_date",
    "station_name",
    "station_operator",
    "station_owner",
    "station_address",
    "station_is24hours",
    "station_carparkcount",
    "station_hascarparkcost",
    "station_maxtimelimit",
    "station_hastouristattraction",
    "station_haschargingcost",
    "station_global_id",
    "connector_count",
    "connector_list_raw",
    "longitude",
    "first_operational_month",
    "point_lon",
    "point_lat",
]

VEHICLE_COLUMNS = [
    "vehicle_id",
    "district_name",
    "motive_power",
    "first_registration_year",
    "first_registration_month",
    "vehicle_make",
    "vehicle_model",
    "vehicle_type",
    "vehicle_usage",
    "first_registration_month_date",
]

REGION_COLUMNS = [
    "tla_code",
    "tla_name",
    "tla_name_ascii",
    "tla_name_key",
    "boundary_year",
    "boundary_wkt",
    "is_valid_tla_geography",
]


def parse_station_feed(raw: DataFrame, repair=LONGITUDE_REPAIR) -> DataFrame:
    """All staged station columns plus ``station_cols``, ``loaded_at``,
    ``current_type_text`` and ``json_ok`` (the record is a JSON object)."""
    rid, bad, good = repair
    # Read as the only element of an array, so that blank text, several
    # values and text behind the object do not pass as a record.
    only = F.from_json(F.concat(F.lit("["), F.col("station_cols"), F.lit("]")), T.ArrayType(STATION_JSON))
    parsed = raw.select("station_cols", "loaded_at", F.when(F.size(only) == 1, only[0]).alias("j"))
    lat = lenient_decimal(clean("j.latitude"), 10, 6)
    lon_raw = lenient_decimal(clean("j.longitude"), 10, 6)
    first_date = day_first_date("j.dateFirstOperational")
    typed = parsed.select(
        "station_cols",
        "loaded_at",
        F.col("j").isNotNull().alias("json_ok"),
        lenient_integer("j.OBJECTID").alias("station_id"),
        lat.alias("latitude"),
        lon_raw.alias("longitude_raw"),
        first_date.alias("first_operation_date"),
        clean("j.NAME").alias("station_name"),
        clean("j.OPERATOR").alias("station_operator"),
        clean("j.OWNER").alias("station_owner"),
        clean("j.ADDRESS").alias("station_address"),
        lenient_boolean("j.is24Hours").alias("station_is24hours"),
        lenient_integer(clean("j.carParkCount")).alias("station_carparkcount"),
        lenient_boolean("j.hasCarparkCost").alias("station_hascarparkcost"),
        clean("j.maxTimeLimit").alias("station_maxtimelimit"),
        lenient_boolean("j.hasTouristAttraction").alias("station_hastouristattraction"),
        lenient_boolean("j.hasChargingCost").alias("station_haschargingcost"),
        F.upper(F.trim(F.col("j.GlobalID"))).alias("station_global_id"),
        lenient_integer("j.numberOfConnectors").alias("connector_count"),
        clean("j.connectorsList").alias("connector_list_raw"),
        F.col("j.currentType").alias("current_type_text"),
    )
    lon = F.when(
        (F.col("station_id") == F.lit(rid)) & (F.col("longitude_raw") == F.lit(bad)),
        F.lit(good).cast("decimal(10,6)"),
    ).otherwise(F.col("longitude_raw"))
    typed = typed.withColumns(
        {
            "longitude": lon,
            "first_operational_month": F.trunc("first_operation_date", "month"),
        }
    )
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return typed.withColumns(
        {
            "point_lon": F.when(in_range, F.col("longitude")),
            "point_lat": F.when(in_range, F.col("latitude")),
        }
    )


def stage_charging_stations(raw: DataFrame) -> DataFrame:
    """Typed station rows: one per feed row, with the longitude repair, the
    first operational month and a range-checked point (``point_lon``,
    ``point_lat`` both NULL when out of range)."""
    return parse_station_feed(raw).select(*STATION_COLUMNS)


def parse_vehicle_feed(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Staged vehicle columns plus ``loaded_at`` (and, with ``keep_raw``, the
    raw text columns prefixed ``raw_``)."""
    year = F.col("first_nz_registration_year").try_cast("bigint")
    month = F.col("first_nz_registration_month").try_cast("bigint")
    return raw.select(
        lenient_integer(F.col("objectid")).alias("vehicle_id"),
        upper_clean("tla").alias("district_name"),
        upper_clean("motive_power").alias("motive_power"),
        year.alias("first_registration_year"),
        month.alias("first_registration_month"),
        F.col("make").alias("vehicle_make"),
        F.col("model").alias("vehicle_model"),
        F.col("vehicle_type"),
        F.col("vehicle_usage"),
        month_from_parts(year, month).alias("first_registration_month_date"),
        F.col("loaded_at"),
        *(
            [F.col(c).alias(f"raw_{c}") for c in raw.columns if c != "loaded_at"]
            if keep_raw
            else []
        ),
    )


def stage_vehicle_register(raw: DataFrame) -> DataFrame:
    """Normalised register: one row per raw row with the registration month."""
    return parse_vehicle_feed(raw).select(*VEHICLE_COLUMNS)


def parse_region_boundaries(raw: DataFrame) -> DataFrame:
    """Staged boundary columns plus ``polygons`` (parsed shapes, valid rows
    only) and ``boundary_id`` (a content hash of the cleaned row)."""
    cleaned = raw.select(
        clean("tla_code").alias("tla_code"),
        clean("tla_name").alias("tla_name"),
        clean("tla_name_ascii").alias("tla_name_ascii"),
        lenient_integer(F.col("boundary_year"), "int").alias("boundary_year"),
        clean("boundary_wkt").alias("boundary_wkt"),
    ).withColumn("tla_name_key", F.upper("tla_name_ascii"))
    parsed = cleaned.withColumn("polygons", parse_polygons("boundary_wkt"))
    valid = polygons_valid("polygons")
    return parsed.select(
        *[c for c in REGION_COLUMNS if c != "is_valid_tla_geography"],
        valid.alias("is_valid_tla_geography"),
        F.when(valid, F.col("polygons")).alias("polygons"),
        F.sha2(
            F.to_json(F.struct(*[c for c in REGION_COLUMNS if c != "is_valid_tla_geography"])),
            256,
        ).alias("boundary_id"),
    )


def stage_region_boundaries(raw: DataFrame) -> DataFrame:
    """Cleaned boundary rows with the matching key and a validity flag."""
    return parse_region_boundaries(raw).select(*REGION_COLUMNS)
