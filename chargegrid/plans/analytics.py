"""Reports on the current register, the current station table and the
supply / demand series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.functions.timeutil import utc_month
from chargegrid.operators.stats import exact_median
from chargegrid.plans.rate import ratio
from chargegrid.plans.vehicles import EV_POWERS

UNMATCHED = "UNMATCHED"


def region_key(col: str = "tla_name_key") -> F.Column:
    return F.coalesce(F.col(col), F.lit(UNMATCHED))


def operative_power_by_region(groups: DataFrame, assignments: DataFrame) -> DataFrame:
    """Power of operative groups with known power, one row per (group,
    covering region); a station covered twice counts in each region."""
    regions = assignments.groupBy("station_id", region_key().alias("region")).agg(
        F.count(F.lit(1)).alias("n")
    )
    ops = groups.where((F.col("connector_status") == "OPERATIVE") & F.col("power_kw").isNotNull())
    joined = ops.join(regions, "station_id", "left").withColumn(
        "region", F.coalesce("region", F.lit(UNMATCHED))
    )
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce("n", F.lit(1)).cast("int")))
    return joined.select("region", "power_kw", copies.alias("_c")).drop("_c")


def median_operative_power_by_region(groups: DataFrame, assignments: DataFrame) -> DataFrame:
    """Exact median, extremes and count of operative connector power per region."""
    m = exact_median(operative_power_by_region(groups, assignments), "region", "power_kw")
    return m.select(
        "region",
        "value_count",
        F.col("min_v").alias("min_kw"),
        F.col("median").alias("median_kw"),
        F.col("max_v").alias("max_kw"),
    )


def approx_power_percentiles_by_region(
    groups: DataFrame, assignments: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of operative power per
    region from a mergeable quantile sketch; the count is exact."""
    vals = operative_power_by_region(groups, assignments)
    p = F.percentile_approx("power_kw", [0.1, 0.5, 0.9], accuracy)
    return (
        vals.groupBy("region")
        .agg(F.count(F.lit(1)).alias("value_count"), p.alias("p"))
        .select(
            "region",
            "value_count",
            F.col("p")[0].cast("bigint").alias("p10_kw"),
            F.col("p")[1].cast("bigint").alias("p50_kw"),
            F.col("p")[2].cast("bigint").alias("p90_kw"),
        )
    )


def approx_distinct_models_by_region(vehicles: DataFrame) -> DataFrame:
    """Vehicles and the number of distinct (make, model) pairs per region of
    the current register.  Pairs are counted first, so the exact number costs
    one shuffle of distinct pairs at every size."""
    pairs = (
        vehicles.where(F.col("district_name").isNotNull())
        .groupBy("district_name", "vehicle_make", "vehicle_model")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("district_name").agg(
        F.sum("n").alias("vehicle_count"), F.count(F.lit(1)).alias("approx_models")
    )


def approx_distinct_vehicles_by_load_month(spark: SparkSession, versions: DataFrame) -> DataFrame:
    """Raw rows and approximately distinct vehicle ids per load month."""
    return versions.groupBy(utc_month("loaded_at", spark).alias("load_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("vehicle_id", 0.01).alias("approx_vehicles"),
    )


def station_density_grid(stations: DataFrame, groups: DataFrame) -> DataFrame:
    """Stations and operative groups per tenth-of-a-degree cell."""
    def cell(c):
        return (F.floor(F.col(c) * 10) / 10).cast("decimal(5,1)")

    located = stations.where(F.col("point_lon").isNotNull() & F.col("point_lat").isNotNull())
    st = located.select("station_id", cell("point_lon").alias("cell_lon"), cell("point_lat").alias("cell_lat"))
    ops = groups.where(F.col("connector_status") == "OPERATIVE").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("ops")
    )
    return (
        st.join(ops, "station_id", "left")
        .groupBy("cell_lon", "cell_lat")
        .agg(
            F.count(F.lit(1)).alias("station_count"),
            F.coalesce(F.sum("ops"), F.lit(0)).cast("bigint").alias("operative_groups"),
        )
    )


def ev_share_by_region_month(vehicles: DataFrame) -> DataFrame:
    """Share of EVs among vehicles first registered per region and month."""
    v = vehicles.where(
        F.col("district_name").isNotNull() & F.col("first_registration_month_date").isNotNull()
    )
    return (
        v.groupBy(
            F.upper(F.trim("district_name")).alias("tla_name"),
            F.col("first_registration_month_date").alias("month_date"),
        )
        .agg(
            F.count(F.lit(1)).alias("vehicle_count"),
            F.count_if(F.col("motive_power").isin(EV_POWERS)).alias("ev_count"),
            F.count_if(F.col("motive_power") == "ELECTRIC").alias("bev_count"),
        )
        .withColumn("ev_share", F.col("ev_count") / F.col("vehicle_count"))
    )


def fleet_mix_by_region_year(vehicles: DataFrame) -> DataFrame:
    """Vehicles per (region, registration year, motive power) and their share
    of the (region, year)."""
    g = vehicles.groupBy(
        "district_name",
        F.year("first_registration_month_date").alias("registration_year"),
        "motive_power",
    ).agg(F.count(F.lit(1)).alias("vehicle_count"))
    w = Window.partitionBy("district_name", "registration_year")
    return g.withColumn("share_of_region_year", F.col("vehicle_count") / F.sum("vehicle_count").over(w))


def ev_model_popularity(vehicles: DataFrame, top: int = 10) -> DataFrame:
    """Top EV (make, model) pairs per registration year."""
    make, model = F.trim("vehicle_make"), F.trim("vehicle_model")
    ev = vehicles.where(
        F.col("motive_power").isin(EV_POWERS)
        & F.col("first_registration_month_date").isNotNull()
        & (F.coalesce(make, F.lit("")) != "")
        & (F.coalesce(model, F.lit("")) != "")
    )
    g = ev.groupBy(
        F.year("first_registration_month_date").alias("registration_year"),
        make.alias("make"),
        model.alias("model"),
    ).agg(
        F.count(F.lit(1)).alias("ev_count"),
        F.count_if(F.col("motive_power") == "ELECTRIC").alias("bev_count"),
    )
    w = Window.partitionBy("registration_year").orderBy(F.desc("ev_count"), "make", "model")
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("registration_year", "rank", "make", "model", "ev_count", "bev_count")
    )


def top_undersupplied_regions(rate: DataFrame, top: int = 5) -> DataFrame:
    """Per month, the regions with the largest shortfall of supply."""
    w = Window.partitionBy("month_date").orderBy("supply_demand_gap_kwh", "tla_name")
    return (
        rate.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "month_date",
            "rank",
            "tla_name",
            "estimated_ev_demand_kwh",
            "monthly_theoretical_output_kwh",
            "supply_demand_gap_kwh",
        )
    )


def regions_without_operative_supply(rate: DataFrame) -> DataFrame:
    """Regions with demand but no charger output in the latest compared month."""
    latest = rate.agg(F.max("month_date")).scalar()
    return rate.where(
        (F.col("month_date") == latest)
        & (F.col("estimated_ev_demand_kwh") > 0)
        & (F.col("monthly_theoretical_output_kwh") == 0)
    ).select("tla_name", "month_date", "estimated_ev_demand_kwh")


def operator_key(name: str) -> Column:
    """Charging operator as reports name it: upper case, trimmed, or UNKNOWN."""
    return F.coalesce(F.upper(F.trim(name)), F.lit("UNKNOWN"))


def operator_connector_share(stations: DataFrame, groups: DataFrame) -> DataFrame:
    """Stations, operative groups and operative kW per operator, with each
    operator's share of all current stations."""
    op = operator_key("station_operator")
    per_station = groups.where(F.col("connector_status") == "OPERATIVE").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("ops"), F.sum("power_kw").alias("kw")
    )
    g = (
        stations.select("station_id", op.alias("operator_key"))
        .join(per_station, "station_id", "left")
        .groupBy("operator_key")
        .agg(
            F.count(F.lit(1)).alias("station_count"),
            F.coalesce(F.sum("ops"), F.lit(0)).cast("bigint").alias("operative_group_count"),
            F.coalesce(F.sum("kw"), F.lit(0)).cast("bigint").alias("operative_kw"),
        )
    )
    total = stations.agg(F.count(F.lit(1))).scalar()
    return g.withColumn("station_share", F.col("station_count") / total)


def connector_type_mix_by_region(groups: DataFrame, assignments: DataFrame) -> DataFrame:
    """Groups and connectors per (region, current type, plug type)."""
    regions = assignments.groupBy("station_id", region_key().alias("region")).agg(
        F.count(F.lit(1)).alias("n")
    )
    j = groups.join(regions, "station_id", "left")
    w = F.coalesce("n", F.lit(1))
    return j.groupBy(
        F.coalesce("region", F.lit(UNMATCHED)).alias("region"), "current_type", "connector_type"
    ).agg(
        F.sum(w).cast("bigint").alias("group_count"),
        F.sum(F.coalesce("connector_count", F.lit(1)) * w).cast("bigint").alias("connector_total"),
    )


def station_openings_by_region_year(stations: DataFrame, assignments: DataFrame) -> DataFrame:
    """New stations per region and opening year, with a running total."""
    dated = stations.where(F.col("first_operation_date").isNotNull()).select(
        "station_id", F.year("first_operation_date").alias("opening_year")
    )
    regions = assignments.select("station_id", region_key().alias("region")).distinct()
    g = (
        dated.join(regions, "station_id", "left")
        .withColumn("region", F.coalesce("region", F.lit(UNMATCHED)))
        .groupBy("region", "opening_year")
        .agg(F.count_distinct("station_id").alias("new_stations"))
    )
    w = Window.partitionBy("region").orderBy("opening_year").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("stations_to_date", F.sum("new_stations").over(w).cast("bigint"))


def yearly_supply_demand_rollup(rate: DataFrame) -> DataFrame:
    """Supply and demand totals per (region, year), per region and overall."""
    r = rate.withColumn("year", F.year("month_date"))
    g = r.rollup("tla_name", "year").agg(
        F.count(F.lit(1)).alias("month_rows"),
        F.sum("estimated_ev_demand_kwh").cast("decimal(30,2)").alias("demand_kwh"),
        F.sum("monthly_theoretical_output_kwh").cast("decimal(30,2)").alias("supply_kwh"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, F.lit("region_year")).when(F.col("gid") == 1, F.lit("region")).otherwise(
        F.lit("all")
    )
    # An empty comparison gives no rows at all, not an empty grand total.
    return g.where(F.col("month_rows") > 0).select(
        level.alias("level"),
        "tla_name",
        F.col("year").cast("int").alias("year"),
        "month_rows",
        "demand_kwh",
        "supply_kwh",
        ratio(F.col("supply_kwh"), F.col("demand_kwh")).alias("ratio"),
    )


def ev_growth_month_over_month(demand: DataFrame) -> DataFrame:
    """Month-over-month growth of the cumulative EV fleet per region."""
    fleet = (F.col("cumulative_bev_count") + F.col("cumulative_phev_count")).cast("bigint")
    d = demand.select("tla_name", "month_date", fleet.alias("ev_fleet"), (
        F.col("new_bev_count") + F.col("new_phev_count")
    ).cast("bigint").alias("new_evs"))
    prev = d.select(
        "tla_name",
        F.add_months("month_date", 1).alias("month_date"),
        F.col("ev_fleet").alias("previous_fleet"),
    )
    j = d.join(prev, ["tla_name", "month_date"], "left")
    growth = F.when(
        F.col("previous_fleet") != 0,
        (F.col("ev_fleet") - F.col("previous_fleet")) / F.col("previous_fleet"),
    )
    return j.select("tla_name", "month_date", "ev_fleet", "previous_fleet", "new_evs", growth.alias("growth"))


def evs_per_operative_connector(rate: DataFrame, demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Cumulative EVs per operative connector group per compared region-month."""
    key = F.upper(F.trim("tla_name")).alias("tla_name")
    d = demand.groupBy(key, "month_date").agg(
        F.sum(F.col("cumulative_bev_count") + F.col("cumulative_phev_count")).alias("ev_fleet")
    )
    s = supply.groupBy(key, "month_date").agg(F.sum("active_connector_count").alias("operative_groups"))
    j = (
        rate.select("tla_name", "month_date")
        .join(d, ["tla_name", "month_date"], "left")
        .join(s, ["tla_name", "month_date"], "left")
    )
    ev = F.coalesce("ev_fleet", F.lit(0)).cast("bigint")
    og = F.coalesce("operative_groups", F.lit(0)).cast("bigint")
    return j.select(
        "tla_name",
        "month_date",
        ev.alias("ev_fleet"),
        og.alias("operative_groups"),
        F.when(og != 0, ev / og).alias("evs_per_group"),
    )
