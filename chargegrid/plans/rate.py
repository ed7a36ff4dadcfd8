"""Supply / demand comparison per official region and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.functions import div_round_half_up
from chargegrid.operators.materialize import materialize
from chargegrid.operators.timeseries import overlap_bounds

RATE_COLUMNS = [
    "rate_sk",
    "tla_name",
    "month_date",
    "estimated_ev_demand_kwh",
    "monthly_theoretical_output_kwh",
    "supply_demand_gap_kwh",
    "connector_output_to_ev_input_rate",
]


def _keyed(series: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """The series keyed by ``upper(trim(tla_name))`` and month, NULL values as
    0 and summed; checkpointed since the month bounds, the month list and
    the final join all read it (it holds at most regions x months rows)."""
    return materialize(
        series.where(F.col("tla_name").isNotNull() & F.col("month_date").isNotNull())
        .select(
            *keys,
            F.upper(F.trim("tla_name")).alias("tla_name"),
            "month_date",
            F.coalesce(F.col(value), F.lit(0)).cast("decimal(24,2)").alias(value),
        )
        .groupBy(*keys, "tla_name", "month_date")
        .agg(F.sum(value).cast("decimal(24,2)").alias(value))
    )


def ratio(supply: Column, demand: Column) -> Column:
    """supply / demand rounded half up to 6 places; NULL unless demand > 0."""
    return F.when(
        demand > 0,
        div_round_half_up(
            (supply * F.lit(100)).cast("decimal(38,0)"),
            (demand * F.lit(100)).cast("decimal(38,0)"),
            6,
            "decimal(18,6)",
        ),
    )


def rate_key(name: Column, month: Column) -> Column:
    """Surrogate key: lower-case hex MD5 of ``NAME|yyyy-MM-dd``."""
    return F.md5(F.concat(name, F.lit("|"), F.date_format(month, "yyyy-MM-dd")))


def official_regions(boundaries: DataFrame) -> DataFrame:
    """Distinct upper-cased, trimmed region keys of all boundary rows."""
    return (
        boundaries.where(F.col("tla_name_key").isNotNull())
        .select(F.upper(F.trim("tla_name_key")).alias("tla_name"))
        .distinct()
    )


def compared_months(demand: DataFrame, supply: DataFrame) -> Column:
    """Scalar sorted array of the months present in either series and inside
    the overlap of their ranges.  It holds at most the months of the
    demand period, so it is small whatever the data volume."""
    d = demand.agg(F.struct(F.min("month_date").alias("lo"), F.max("month_date").alias("hi"))).scalar()
    s = supply.agg(F.struct(F.min("month_date").alias("lo"), F.max("month_date").alias("hi"))).scalar()
    start, end = overlap_bounds(d["lo"], d["hi"], s["lo"], s["hi"])
    months = (
        demand.select("month_date")
        .union(supply.select("month_date"))
        .where(F.col("month_date").between(start, end))
        .distinct()
    )
    return months.agg(F.sort_array(F.collect_list("month_date"))).scalar()


def supply_demand_rate(
    boundaries: DataFrame, demand: DataFrame, supply: DataFrame
) -> DataFrame:
    """Charger output against estimated EV demand for every official region
    over the months both series share; a missing side is 0.

    ``boundaries`` are staged boundary rows (valid shape or not); both series
    are keyed by ``upper(trim(tla_name))`` so supply recorded under a display
    name that differs from the ASCII key does not reach its region.
    """
    d = _keyed(demand, "estimated_ev_demand_kwh", [])
    s = _keyed(supply, "monthly_theoretical_output_kwh", [])
    grid = official_regions(boundaries).select(
        "tla_name", F.explode(compared_months(d, s)).alias("month_date")
    )
    return finish_rate(grid, d, s, [])


def finish_rate(grid: DataFrame, d: DataFrame, s: DataFrame, keys: list[str]) -> DataFrame:
    joined = grid.join(d, [*keys, "tla_name", "month_date"], "left").join(
        s, ["tla_name", "month_date"], "left"
    )
    zero = F.lit(0).cast("decimal(24,2)")
    dem = F.coalesce("estimated_ev_demand_kwh", zero)
    sup = F.coalesce("monthly_theoretical_output_kwh", zero)
    out = joined.select(*keys, "tla_name", "month_date", dem.alias("d"), sup.alias("s"))
    return out.select(
        *keys,
        rate_key(F.col("tla_name"), F.col("month_date")).alias("rate_sk"),
        "tla_name",
        "month_date",
        F.col("d").alias("estimated_ev_demand_kwh"),
        F.col("s").alias("monthly_theoretical_output_kwh"),
        (F.col("s") - F.col("d")).cast("decimal(25,2)").alias("supply_demand_gap_kwh"),
        ratio(F.col("s"), F.col("d")).alias("connector_output_to_ev_input_rate"),
    )


def scenario_supply_demand_rate(
    boundaries: DataFrame, scenario_demand: DataFrame, supply: DataFrame
) -> DataFrame:
    """``supply_demand_rate`` per scenario of a scenario demand series.

    Every scenario prices the same (region, month) rows, so the compared
    months are the same for all of them and are computed once.
    """
    d = _keyed(scenario_demand, "estimated_ev_demand_kwh", ["scenario_id"])
    s = _keyed(supply, "monthly_theoretical_output_kwh", [])
    months = compared_months(d, s)
    ids = scenario_demand.agg(F.sort_array(F.collect_set("scenario_id"))).scalar()
    grid = (
        official_regions(boundaries)
        .select("tla_name", F.explode(months).alias("month_date"))
        .select(F.explode(ids).alias("scenario_id"), "tla_name", "month_date")
    )
    return finish_rate(grid, d, s, ["scenario_id"])
