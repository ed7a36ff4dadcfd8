"""What the feeds' earlier loads said: versions of vehicle records, revisions
of EV counts and the time that connectors spent in each status.

Every model first keeps one record per id and load time.  The windows then see
one row per load in which an id came, however often its rows repeat.  Vehicle
records are dealt out by id once, for that step and for the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.functions.timeutil import utc_month
from chargegrid.operators.partitions import dealt_by
from chargegrid.operators.timeseries import running_sum
from chargegrid.plans.analytics import operator_key
from chargegrid.plans.connectors import explode_connector_groups
from chargegrid.plans.feeds import VEHICLE_RAW_TEXT, station_versions
from chargegrid.plans.staging import VEHICLE_COLUMNS, parse_vehicle_feed
from chargegrid.plans.vehicles import EV_POWERS

HISTORY_COLUMNS = [
    "vehicle_id",
    "version_number",
    "valid_from",
    "valid_to",
    "is_current",
    *[c for c in VEHICLE_COLUMNS if c != "vehicle_id"],
]


def _last_of(raw: DataFrame, span: Column) -> DataFrame:
    """The preferred register row of each vehicle in each ``span`` of load
    times, staged, with the span: the latest, then the greatest raw values."""
    versions = parse_vehicle_feed(raw, keep_raw=True).where(F.col("vehicle_id").isNotNull())
    raw_text = [f"raw_{c}" for c in VEHICLE_RAW_TEXT]
    rows = dealt_by(versions.select("vehicle_id", "loaded_at", *raw_text), "vehicle_id", raw.count())
    order = F.struct("loaded_at", *[F.col(f"raw_{c}").alias(c) for c in VEHICLE_RAW_TEXT])
    kept = rows.groupBy("vehicle_id", span.alias("span")).agg(F.max(order).alias("r"))
    staged = parse_vehicle_feed(kept.select("r.*", "span", "vehicle_id"), keep_raw=True)
    # The id that the rows were dealt out by, so that the windows need no other shuffle.
    return staged.drop("vehicle_id").withColumnsRenamed({"raw_span": "span", "raw_vehicle_id": "vehicle_id"})


def vehicle_register_history(raw: DataFrame) -> DataFrame:
    """Every version of each vehicle's record and when it was current.

    Successive loads that agree in all staged columns are one version; values
    that return after a change start a new one.  ``valid_to`` is the start of
    the next version, NULL for the last.
    """
    records = _last_of(raw, F.col("loaded_at")).select(*VEHICLE_COLUMNS, "loaded_at")
    loads = Window.partitionBy("vehicle_id").orderBy("loaded_at")
    values = F.struct(*[c for c in VEHICLE_COLUMNS if c != "vehicle_id"])
    # Outside the struct a NULL means that there is no earlier record.
    starts = records.withColumn("before", F.lag(values).over(loads)).where(
        F.col("before").isNull() | ~values.eqNullSafe(F.col("before"))
    )
    return starts.select(
        F.row_number().over(loads).alias("version_number"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(loads).alias("valid_to"),
        *VEHICLE_COLUMNS,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def ev_registration_revisions(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """How each month's loads changed the number of EVs per region and
    registration month.

    A vehicle whose record changes takes one from the region-month it was
    counted in and adds one to the new.  The revisions of a region-month add up
    to its present count.
    """
    records = _last_of(raw, utc_month("loaded_at", spark))
    counted = (
        F.col("motive_power").isin(EV_POWERS)
        & F.col("district_name").isNotNull()
        & F.col("first_registration_month_date").isNotNull()
    )
    place = F.when(
        counted, F.struct(F.col("district_name").alias("tla_name"), F.col("first_registration_month_date").alias("month_date"))
    )
    months = Window.partitionBy("vehicle_id").orderBy("load_month")
    moves = (
        records.select("vehicle_id", F.col("span").alias("load_month"), place.alias("new"))
        .withColumn("old", F.lag("new").over(months))
        .where(~F.col("new").eqNullSafe(F.col("old")))
    )
    events = F.array(
        F.struct(F.col("new").alias("place"), F.lit(1).alias("n")), F.struct(F.col("old").alias("place"), F.lit(-1).alias("n"))
    )
    revisions = (
        moves.select("load_month", F.explode(events).alias("e"))
        .where(F.col("e.place").isNotNull())
        .groupBy("e.place.tla_name", "e.place.month_date", "load_month")
        .agg(F.sum("e.n").alias("revision"))
        .where(F.col("revision") != 0)
        .withColumn("place", F.struct("tla_name", "month_date"))
    )
    return revisions.select(
        "tla_name", "month_date", "load_month", running_sum("revision", "place", "load_month").alias("ev_count"), "revision"
    )


def connector_availability_by_operator(raw: DataFrame) -> DataFrame:
    """Hours that each operator's connector groups spent operative, inoperative
    and otherwise.

    A station's record holds until its next one, the last one until the latest
    load of the whole feed.  Unreadable records and those without an id are left
    out, but still count towards that latest load.
    """
    records = station_versions(raw).where(F.col("json_ok") & F.col("station_id").isNotNull())
    kept = records.groupBy("station_id", "loaded_at").agg(
        F.max(F.struct("station_cols", "station_operator", "first_operational_month", "connector_list_raw")).alias("r")
    ).select("station_id", "loaded_at", "r.*")
    until = F.coalesce(
        F.lead("loaded_at").over(Window.partitionBy("station_id").orderBy("loaded_at")), raw.agg(F.max("loaded_at")).scalar()
    )
    held = (F.unix_micros(until) - F.unix_micros("loaded_at")).cast("decimal(20,0)")
    spans = kept.withColumns({"held": held, "operator_key": operator_key("station_operator")})
    status = F.coalesce("connector_status", F.lit(""))

    def hours(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("held")).otherwise(0)).cast("double") / 3.6e9

    operative, inoperative = F.col("operative_hours"), F.col("inoperative_hours")
    return (
        explode_connector_groups(spans, keep=("held", "operator_key"))
        .groupBy("operator_key")
        .agg(
            hours(status == "OPERATIVE").alias("operative_hours"),
            hours(status == "INOPERATIVE").alias("inoperative_hours"),
            hours(~status.isin("OPERATIVE", "INOPERATIVE")).alias("other_hours"),
        )
        .withColumn("availability", F.try_divide(operative, operative + inoperative))
    )
