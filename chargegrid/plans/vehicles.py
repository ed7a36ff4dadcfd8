"""Electric-vehicle selection and register reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Register motive powers that count as electric vehicles, with their type.
EV_TYPES = [("ELECTRIC", "BEV"), ("PLUGIN PETROL HYBRID", "PHEV")]
EV_POWERS = [p for p, _ in EV_TYPES]

EV_COLUMNS = [
    "vehicle_id",
    "tla_name",
    "first_registration_month_date",
    "motive_power",
    "ev_type",
    "vehicle_make",
    "vehicle_model",
    "vehicle_type",
    "vehicle_usage",
]


def ev_type(power) -> "F.Column":
    """BEV / PHEV label of an (upper-cased, trimmed) motive power, else NULL."""
    expr = None
    for p, t in EV_TYPES:
        expr = (F.when(power == p, F.lit(t))) if expr is None else expr.when(power == p, F.lit(t))
    return expr


def select_evs(vehicles: DataFrame) -> DataFrame:
    """Battery-electric and plug-in hybrid rows of the staged register."""
    return (
        vehicles.where(F.col("motive_power").isin(EV_POWERS))
        .withColumn("ev_type", ev_type(F.col("motive_power")))
        .withColumn("tla_name", F.col("district_name"))
        .select(*EV_COLUMNS)
    )


def unmatched_vehicle_regions(vehicles: DataFrame, regions: DataFrame) -> DataFrame:
    """Register region names that equal no boundary key, with vehicle and EV
    counts (a NULL name is one group)."""
    keys = (
        regions.where(F.col("tla_name_key").isNotNull())
        .select(F.upper(F.trim("tla_name_key")).alias("k"))
        .distinct()
    )
    counts = vehicles.groupBy("district_name").agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.count_if(F.col("motive_power").isin(EV_POWERS)).alias("ev_count"),
    )
    return counts.join(keys, counts["district_name"] == keys["k"], "left_anti").select(
        "district_name", "vehicle_count", "ev_count"
    )
