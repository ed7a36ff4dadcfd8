"""Monthly charger supply per region.

A connector group counts in every calendar month from its station's first
operational month.  Instead of joining every connector row to every later
month (a range join that grows with rows x months), the inputs are reduced
per station id first, weighted by how many station and assignment rows share
that id, reduced again to (region, first month), and the monthly series is a
window running total over each region's months.  All reductions are partial
(map-side) aggregates, so a station id repeated across many feed rows costs
one row after the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.config import DEFAULT_CALENDAR, Calendar, SupplyOptions
from chargegrid.operators.materialize import materialize
from chargegrid.operators.timeseries import month_sequence, running_sum

SUPPLY_COLUMNS = [
    "month_date",
    "tla_name",
    "station_count",
    "active_connector_count",
    "monthly_theoretical_output_kwh",
]

UNMATCHED = "UNMATCHED"


def monthly_supply(
    connectors: DataFrame,
    stations: DataFrame,
    assignments: DataFrame,
    options: SupplyOptions = SupplyOptions(),
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Stations, operative connector groups and theoretical output (kWh) in
    service per region and calendar month.

    Each connector row is joined to every staged station row and every
    assignment row with its station id (repeats multiply).  The region is
    ``options.region_column`` of the assignment, or UNMATCHED.  Output is
    ``power * hours_per_day * days_in_month`` summed over operative rows;
    it is NULL when every contributing power is NULL.
    """
    op = F.col("connector_status") == "OPERATIVE"
    weight = (
        F.coalesce(F.col("connector_count"), F.lit(1)) if options.weight_by_count else F.lit(1)
    )
    power = F.col("power_kw").cast("decimal(21,2)")
    per_station = (
        connectors.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(op, weight).otherwise(0)).alias("active"),
            F.sum(F.when(op, power * weight)).alias("power"),
            F.count_if(~op | op.isNull() | power.isNotNull()).alias("terms"),
        )
    )
    station_months = (
        stations.where(
            F.col("station_id").isNotNull() & F.col("first_operational_month").isNotNull()
        )
        .groupBy("station_id", "first_operational_month")
        .agg(F.count(F.lit(1)).alias("n_station_rows"))
    )
    region = F.coalesce(F.col(options.region_column), F.lit(UNMATCHED))
    station_regions = (
        assignments.where(F.col("station_id").isNotNull())
        .groupBy("station_id", region.alias("tla_name"))
        .agg(F.count(F.lit(1)).alias("n_region_rows"))
    )
    start, end = F.lit(calendar.start), F.lit(calendar.end)
    # One row per (station, region, first month) with its weight: small (it
    # grows with distinct stations, not with feed rows) and read three times
    # below, so it is checkpointed once.
    joined = materialize(
        per_station.join(station_months, "station_id")
        .join(station_regions, "station_id", "left")
        .where(F.col("first_operational_month") <= end)
        .select(
            "station_id",
            F.coalesce("tla_name", F.lit(UNMATCHED)).alias("tla_name"),
            F.greatest("first_operational_month", start).alias("month_date"),
            (F.col("n_station_rows") * F.coalesce("n_region_rows", F.lit(1))).alias("w"),
            "rows",
            "active",
            "power",
            "terms",
        )
    )
    firsts = (
        joined.groupBy("tla_name", "station_id")
        .agg(F.min("month_date").alias("month_date"))
        .groupBy("tla_name", "month_date")
        .agg(F.count(F.lit(1)).alias("new_stations"))
    )
    sums = joined.groupBy("tla_name", "month_date").agg(
        F.sum(F.col("active") * F.col("w")).alias("active"),
        F.sum(F.col("power") * F.col("w")).alias("power"),
        F.sum(F.col("terms") * F.col("w")).alias("terms"),
        F.min("month_date").alias("first_month"),
    )
    grid = (
        sums.groupBy("tla_name")
        .agg(F.min("month_date").alias("first_month"))
        .select("tla_name", F.explode(month_sequence(F.col("first_month"), end)).alias("month_date"))
    )
    series = (
        grid.join(sums.drop("first_month"), ["tla_name", "month_date"], "left")
        .join(firsts, ["tla_name", "month_date"], "left")
        .na.fill(0, ["active", "terms", "new_stations"])
    )
    days = F.dayofmonth(F.last_day("month_date"))
    cum_power = F.coalesce(running_sum("power", "tla_name", "month_date"), F.lit(0))
    kwh = F.when(
        running_sum("terms", "tla_name", "month_date") > 0,
        (cum_power * F.lit(options.hours_per_day) * days).try_cast("decimal(24,2)"),
    )
    return series.select(
        "month_date",
        "tla_name",
        running_sum("new_stations", "tla_name", "month_date").cast("bigint").alias("station_count"),
        running_sum("active", "tla_name", "month_date").cast("bigint").alias(
            "active_connector_count"
        ),
        kwh.alias("monthly_theoretical_output_kwh"),
    )
