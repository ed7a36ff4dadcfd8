"""Monthly EV charging demand per region.

Counting is separated from pricing: EVs are counted once per (region, month,
type) with a map-side partial aggregate, months before the period are moved
onto its first month as an opening balance, and cumulative counts are window
sums over the dense (region x period month) grid.  kWh is derived from the
counts afterwards, exactly: the per-vehicle kWh is a ratio of the assumption
decimals, so the total is one integer division rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.config import ASSUMPTION_TYPES, DEMAND_MONTH_CAP, Assumptions
from chargegrid.functions import div_round_half_up
from chargegrid.operators.timeseries import month_sequence, overlap_bounds, running_sum
from chargegrid.plans.vehicles import ev_type

DEMAND_COLUMNS = [
    "tla_name",
    "month_date",
    "new_bev_count",
    "new_phev_count",
    "cumulative_bev_count",
    "cumulative_phev_count",
    "cumulative_bev_equivalent_count",
    "new_ev_demand_kwh",
    "estimated_ev_demand_kwh",
    *[f"assumed_{n}" for n in ASSUMPTION_TYPES],
]

COUNT_COLUMNS = [
    "tla_name",
    "month_date",
    "new_bev_count",
    "new_phev_count",
    "cumulative_bev_count",
    "cumulative_phev_count",
]


def assumption_literals(a: Assumptions) -> dict[str, Column]:
    """The six assumptions as typed literal columns, keyed by name."""
    return {n: F.lit(getattr(a, n)).cast(t) for n, t in ASSUMPTION_TYPES.items()}


def registration_counts(vehicles: DataFrame) -> DataFrame:
    """Vehicles per (region, registration month, EV type) over all staged
    register rows (``ev_type`` NULL for other powers).

    This one partial aggregate is the only pass over the register; its size
    is bounded by regions x months x 3 whatever the number of vehicles, and
    it is checkpointed because both the period bounds and the counts read it.
    """
    from chargegrid.operators.materialize import materialize

    return materialize(
        vehicles.groupBy(
            F.col("district_name").alias("tla_name"),
            F.col("first_registration_month_date").alias("month"),
            ev_type(F.col("motive_power")).alias("ev_type"),
        ).agg(F.count(F.lit(1)).alias("n"))
    )


def demand_period(
    registrations: DataFrame, stations: DataFrame, month_cap: int = DEMAND_MONTH_CAP
) -> tuple[Column, Column]:
    """Scalar bounds of the demand period: the overlap of the stations' first
    operational months and the registration months of all vehicles, cut to
    ``month_cap`` months.  Both NULL when either side has no month."""
    from chargegrid.operators.materialize import materialize

    opened = F.col("first_operational_month")
    s = materialize(stations.agg(F.struct(F.min(opened).alias("lo"), F.max(opened).alias("hi")).alias("s"))).scalar()
    v = registrations.agg(
        F.struct(F.min("month").alias("lo"), F.max("month").alias("hi"))
    ).scalar()
    start, end = overlap_bounds(s["lo"], s["hi"], v["lo"], v["hi"])
    return start, F.least(end, F.add_months(start, month_cap - 1))


def demand_counts(
    vehicles: DataFrame, stations: DataFrame, month_cap: int = DEMAND_MONTH_CAP
) -> DataFrame:
    """New and cumulative BEV / PHEV counts per (region of an EV, period month).

    EVs need a region and a month.  Every such region gets the full period,
    even when all its EVs fall after it; EVs before the period form an
    opening balance on its first month.
    """
    return _period_counts(registration_counts(vehicles), stations, month_cap)


def _period_counts(reg: DataFrame, stations: DataFrame, month_cap: int) -> DataFrame:
    evs = reg.where(
        F.col("ev_type").isNotNull() & F.col("tla_name").isNotNull() & F.col("month").isNotNull()
    )
    start, end = demand_period(reg, stations, month_cap)
    m = F.col("month")
    bev = F.col("ev_type") == "BEV"
    phev = F.col("ev_type") == "PHEV"

    def total(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    counted = (
        evs.where(m <= end)
        .withColumn("month_date", F.greatest(m, start))
        .groupBy("tla_name", "month_date")
        .agg(
            total(bev).alias("bev"),
            total(phev).alias("phev"),
            total(bev & (m >= start)).alias("new_bev"),
            total(phev & (m >= start)).alias("new_phev"),
        )
    )
    grid = (
        evs.select("tla_name")
        .distinct()
        .select("tla_name", F.explode(month_sequence(start, end)).alias("month_date"))
    )
    filled = grid.join(counted, ["tla_name", "month_date"], "left").na.fill(
        0, ["bev", "phev", "new_bev", "new_phev"]
    )
    return filled.select(
        "tla_name",
        "month_date",
        F.col("new_bev").cast("int").alias("new_bev_count"),
        F.col("new_phev").cast("int").alias("new_phev_count"),
        running_sum("bev", "tla_name", "month_date").cast("int").alias("cumulative_bev_count"),
        running_sum("phev", "tla_name", "month_date").cast("int").alias("cumulative_phev_count"),
    )


def _scaled(c: Column, places: int) -> Column:
    return (c * F.lit(10**places)).cast("decimal(38,0)")


def demand_kwh(bev: Column, phev: Column, a: dict[str, Column]) -> Column:
    """Exact kWh of ``bev`` BEVs and ``phev`` PHEVs, rounded half up to cents.

    Per-vehicle kWh = capacity * (distance / range) / efficiency * share, a
    PHEV using capacity * factor.  NULL when range or efficiency is 0.
    """
    cap = _scaled(a["bev_battery_capacity_kwh"], 2)
    fac = _scaled(a["phev_capacity_factor"], 4)
    dist = _scaled(a["monthly_distance_km"], 2)
    share = _scaled(a["public_charging_share"], 4)
    rng = _scaled(a["range_per_charge_km"], 2)
    eff = _scaled(a["charging_efficiency"], 4)
    vehicles = (bev.cast("decimal(20,0)") * F.lit(10**4) + phev.cast("decimal(20,0)") * fac).cast(
        "decimal(38,0)"
    )
    num = (((vehicles * cap).cast("decimal(38,0)") * dist).cast("decimal(38,0)") * share).cast(
        "decimal(38,0)"
    )
    den = ((rng * eff).cast("decimal(38,0)") * F.lit(10**6)).cast("decimal(38,0)")
    return div_round_half_up(num, den, 2, "decimal(24,2)")


def price_demand(counts: DataFrame, a: dict[str, Column]) -> DataFrame:
    """Add kWh, the BEV-equivalent count and the assumption columns to counts.

    ``a`` maps the six assumption names to columns (literals or columns of a
    scenario row).
    """
    cum_b, cum_p = F.col("cumulative_bev_count"), F.col("cumulative_phev_count")
    new_b, new_p = F.col("new_bev_count"), F.col("new_phev_count")
    est = demand_kwh(cum_b, cum_p, a)
    new = demand_kwh(new_b, new_p, a)
    undefined = est.isNull()
    all_new = (cum_b + cum_p > 0) & (new_b + new_p == cum_b + cum_p)
    zero = F.lit(0).cast("decimal(24,2)")
    return counts.select(
        *[c for c in counts.columns if c not in COUNT_COLUMNS],
        *COUNT_COLUMNS,
        (cum_b + cum_p * a["phev_capacity_factor"]).cast("decimal(20,4)").alias(
            "cumulative_bev_equivalent_count"
        ),
        F.when(undefined & all_new, F.lit(None).cast("decimal(24,2)"))
        .when(undefined, zero)
        .otherwise(new)
        .alias("new_ev_demand_kwh"),
        F.coalesce(est, zero).alias("estimated_ev_demand_kwh"),
        *[a[n].cast(t).alias(f"assumed_{n}") for n, t in ASSUMPTION_TYPES.items()],
    )


def monthly_demand(
    vehicles: DataFrame,
    stations: DataFrame,
    assumptions: Assumptions = Assumptions(),
    month_cap: int = DEMAND_MONTH_CAP,
) -> DataFrame:
    """New and cumulative EVs and their monthly charging demand per region and
    month under one set of assumptions.

    ``vehicles`` are staged register rows, ``stations`` staged station rows
    (they only bound the period).
    """
    counts = demand_counts(vehicles, stations, month_cap)
    return price_demand(counts, assumption_literals(assumptions.quantized())).select(
        *DEMAND_COLUMNS
    )


def demand_from_registrations(registrations: DataFrame, stations: DataFrame) -> DataFrame:
    """``monthly_demand`` from written registration counts (see
    ``registration_counts``) instead of the register."""
    counts = _period_counts(registrations, stations, DEMAND_MONTH_CAP)
    return price_demand(counts, assumption_literals(Assumptions().quantized())).select(*DEMAND_COLUMNS)


def scenario_array(scenarios: DataFrame) -> Column:
    """All scenario rows as one scalar array of structs.

    The scenario table is a small parameter table; it is read as a scalar
    subquery and exploded onto each result row.
    """
    return scenarios.agg(
        F.collect_list(F.struct("scenario_id", *ASSUMPTION_TYPES.keys()))
    ).scalar()


def scenario_demand(
    vehicles: DataFrame,
    stations: DataFrame,
    scenarios: DataFrame,
    month_cap: int = DEMAND_MONTH_CAP,
) -> DataFrame:
    """``monthly_demand`` once per stored assumption scenario, prefixed by
    ``scenario_id``.  The counts are computed once and priced per scenario."""
    counts = demand_counts(vehicles, stations, month_cap)
    per = counts.withColumn("s", F.explode(scenario_array(scenarios)))
    a = {n: F.col(f"s.{n}").cast(t) for n, t in ASSUMPTION_TYPES.items()}
    priced = price_demand(per.withColumn("scenario_id", F.col("s.scenario_id")), a)
    return priced.select("scenario_id", *DEMAND_COLUMNS)


def demand_as_of(feeds, cutoff, assumptions: Assumptions = Assumptions()) -> DataFrame:
    """``monthly_demand`` on only the register and station rows loaded at or
    before ``cutoff`` (a timezone-aware datetime)."""
    from chargegrid.plans.staging import stage_charging_stations, stage_vehicle_register

    t = F.lit(cutoff).cast("timestamp")
    vehicles = stage_vehicle_register(feeds.vehicles.where(F.col("loaded_at") <= t))
    stations = stage_charging_stations(feeds.stations.where(F.col("loaded_at") <= t))
    return monthly_demand(vehicles, stations, assumptions)
