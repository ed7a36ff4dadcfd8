"""Feed management: current tables, quarantine and load profiling.

The raw feeds are append-only loads: a station or vehicle may come again in
a later load with changed values, and exact repeats occur.  These models
keep the latest record per id, set aside what cannot be used, and describe
how the loads arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.functions.timeutil import utc_date, utc_month
from chargegrid.operators.latest import latest_per_key
from chargegrid.operators.partitions import dealt_by
from chargegrid.plans.connectors import explode_connector_groups
from chargegrid.plans.staging import VEHICLE_COLUMNS, parse_station_feed, parse_vehicle_feed
from chargegrid.plans.vehicles import EV_POWERS
from chargegrid.sources.schemas import MOTOR_VEHICLE_RAW

# Raw register columns in table order (the tie-break order of versions).
VEHICLE_RAW_TEXT = [f.name for f in MOTOR_VEHICLE_RAW.fields if f.name != "loaded_at"]

CURRENT_VEHICLE_COLUMNS = [*VEHICLE_COLUMNS, "loaded_at"]

CURRENT_STATION_COLUMNS = [
    "station_id",
    "station_global_id",
    "first_operation_date",
    "first_operational_month",
    "longitude",
    "latitude",
    "point_lon",
    "point_lat",
    "station_operator",
    "connector_count",
    "connector_list_raw",
    "loaded_at",
]


def vehicle_versions(raw: DataFrame) -> DataFrame:
    """Staged register rows keeping ``loaded_at`` and the raw text."""
    return parse_vehicle_feed(raw, keep_raw=True)


def current_vehicles(versions: DataFrame) -> DataFrame:
    """Latest record per vehicle id: greatest ``loaded_at``, then greatest raw
    values compared column by column as text (NULL lowest).  Rows without a
    readable id are left out.

    Only the raw row travels through the shuffle (it is also the tie-break
    key); the kept row is staged again after the reduction.
    """
    order = ["loaded_at", *[f"raw_{c}" for c in VEHICLE_RAW_TEXT]]
    kept = latest_per_key(versions, "vehicle_id", order, [])
    raw = kept.select(
        *[F.col(f"raw_{c}").alias(c) for c in VEHICLE_RAW_TEXT], "loaded_at"
    )
    return parse_vehicle_feed(raw).select(*CURRENT_VEHICLE_COLUMNS)


def station_versions(raw: DataFrame) -> DataFrame:
    """Staged station rows keeping ``loaded_at``, the JSON text and whether
    the text parsed as a JSON object."""
    return parse_station_feed(raw)


def current_stations(versions: DataFrame) -> DataFrame:
    """Latest readable record per station id: greatest ``loaded_at``, then
    greatest JSON text."""
    # Without an id, so that counting the rows need not read the JSON text.
    ok = versions.withColumn("station_id", F.when(F.col("json_ok"), F.col("station_id")))
    payload = [c for c in CURRENT_STATION_COLUMNS if c != "station_id"] + ["station_cols"]
    return latest_per_key(ok, "station_id", ["loaded_at", "station_cols"], payload).select(
        *CURRENT_STATION_COLUMNS
    )


def quarantine_station_records(raw: DataFrame) -> DataFrame:
    """One row per (feed row, reason) for every reason that applies:
    bad_json (only reason tested for such rows), no_station_id, no_point,
    no_first_date, no_connector_list, unsplit_groups."""
    v = station_versions(raw)
    reasons = [
        ("no_station_id", F.col("station_id").isNull()),
        ("no_point", F.col("point_lon").isNull()),
        ("no_first_date", F.col("first_operation_date").isNull()),
        ("no_connector_list", F.col("connector_list_raw").isNull()),
        ("unsplit_groups", F.coalesce(F.col("connector_list_raw").contains("}, {"), F.lit(False))),
    ]
    tags = F.when(~F.col("json_ok"), F.array(F.lit("bad_json"))).otherwise(
        F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]),
            lambda x: x.isNotNull(),
        )
    )
    return v.select(
        "station_id", F.explode(tags).alias("reason"), "station_cols", "loaded_at"
    )


def vehicle_duplicate_report(raw: DataFrame) -> DataFrame:
    """Vehicle ids found in two or more register rows, with the number of
    distinct versions (all raw columns but ``loaded_at``; NULLs equal).

    Rows are dealt out by id first: nearly all of them differ, and counting them
    where they are read would keep a whole part of the register in memory."""
    v = vehicle_versions(raw).where(F.col("vehicle_id").isNotNull())
    v = dealt_by(v.select("vehicle_id", "loaded_at", *[f"raw_{c}" for c in VEHICLE_RAW_TEXT]), "vehicle_id", raw.count())
    version = F.struct(*[F.col(f"raw_{c}") for c in VEHICLE_RAW_TEXT])
    return (
        v.groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(version).alias("version_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("row_count") >= 2)
    )


def registration_lateness_profile(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Rows per (load month, lateness bucket) and how many are EVs.  The lag
    runs from the registration month to the load date (UTC)."""
    v = parse_vehicle_feed(raw)
    lag = F.datediff(utc_date("loaded_at", spark), F.col("first_registration_month_date"))
    bucket = (
        F.when(F.col("first_registration_month_date").isNull(), F.lit("unknown"))
        .when(lag < 0, F.lit("negative"))
        .when(lag <= 31, F.lit("0-31"))
        .when(lag <= 365, F.lit("32-365"))
        .when(lag <= 1825, F.lit("366-1825"))
        .otherwise(F.lit("over 1825"))
    )
    return v.groupBy(utc_month("loaded_at", spark).alias("load_month"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("motive_power").isin(EV_POWERS)).alias("ev_row_count"),
    )


def connector_status_changes(raw: DataFrame) -> DataFrame:
    """Connector groups whose status differs from the same group number in
    the station's previous feed record (NULL equals NULL; a group absent
    before is not a change).

    Of several records with one load time the greatest text counts, so the
    window per station only orders its load times.
    """
    records = station_versions(raw).where(F.col("station_id").isNotNull())
    columns = [c for c in records.columns if c not in ("station_id", "loaded_at", "station_cols")]
    records = (
        records.groupBy("station_id", "loaded_at")
        .agg(F.max_by(F.struct("station_cols", *columns), "station_cols").alias("r"))
        .select("station_id", "loaded_at", "r.*")
    )
    w = Window.partitionBy("station_id").orderBy("loaded_at")
    ordered = records.withColumn("rec", F.row_number().over(w))
    groups = explode_connector_groups(ordered, keep=("loaded_at", "rec")).select(
        "station_id", "rec", "loaded_at", "connector_group_number", "connector_status"
    )
    prev = groups.select(
        "station_id",
        (F.col("rec") + 1).alias("rec"),
        "connector_group_number",
        F.col("loaded_at").alias("previous_loaded_at"),
        F.col("connector_status").alias("previous_status"),
    )
    joined = groups.join(prev, ["station_id", "rec", "connector_group_number"])
    return joined.where(~F.col("connector_status").eqNullSafe(F.col("previous_status"))).select(
        "station_id",
        "connector_group_number",
        "loaded_at",
        "previous_loaded_at",
        "previous_status",
        F.col("connector_status").alias("new_status"),
    )
