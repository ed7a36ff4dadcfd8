"""Published dimensions and the mismatch fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.config import ASSUMPTION_TYPES, Assumptions
from chargegrid.plans.connectors import CONNECTOR_COLUMNS
from chargegrid.plans.demand import assumption_literals, scenario_array

DIM_EV_ASSUMPTIONS = [
    "bev_battery_capacity_kwh",
    "phev_capacity_factor",
    "monthly_distance_km",
    "range_per_charge_km",
]

DIM_EV_COLUMNS = [
    "vehicle_id",
    "ev_type",
    "tla_name",
    "first_registration_month_date",
    "first_registration_year",
    "first_registration_month",
    *[f"assumed_{n}" for n in DIM_EV_ASSUMPTIONS],
    "vehicle_capacity_factor",
    "assumed_battery_capacity_kwh",
]

FACT_COLUMNS = [
    "rate_sk",
    "tla_name",
    "month_date",
    "connector_output_to_ev_input_rate",
    "tla_display_name",
    "calendar_month_date",
]


def dim_connector(connectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Connector groups with a surrogate key (MD5 of the config id), the
    station's global id and its region key.

    Each connector row meets every assignment row of its station id.  The
    assignments are first reduced to distinct (station id, global id, key)
    with a multiplicity, so the join side per id stays small even when a
    station id repeats across many feed rows; the multiplicity then restores
    the repeated rows.
    """
    per_station = assignments.groupBy("station_id", "station_global_id", "tla_name_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Rows without a station id match nothing and would all share one key.
    known = F.col("station_id").isNotNull()
    joined = connectors.where(known).join(per_station.where(known), "station_id", "left")
    joined = joined.unionByName(connectors.where(~known), allowMissingColumns=True)
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce(F.col("n"), F.lit(1)).cast("int")))
    return joined.select(
        F.md5(F.col("connector_config_id")).alias("connector_key"),
        *CONNECTOR_COLUMNS,
        "station_global_id",
        "tla_name_key",
        copies.alias("_copy"),
    ).drop("_copy")


def _dim_ev_columns(evs: DataFrame, a: dict[str, Column]) -> list[Column]:
    phev = F.col("ev_type") == "PHEV"
    cap = a["bev_battery_capacity_kwh"]
    fac = a["phev_capacity_factor"]
    m = F.col("first_registration_month_date")
    return [
        "vehicle_id",
        "ev_type",
        F.upper(F.trim("tla_name")).alias("tla_name"),
        m.alias("first_registration_month_date"),
        F.year(m).alias("first_registration_year"),
        F.month(m).alias("first_registration_month"),
        *[a[n].cast(ASSUMPTION_TYPES[n]).alias(f"assumed_{n}") for n in DIM_EV_ASSUMPTIONS],
        F.when(phev, fac).otherwise(F.lit(1)).cast("decimal(10,4)").alias("vehicle_capacity_factor"),
        F.when(phev, cap * fac).otherwise(cap).cast("decimal(10,2)").alias(
            "assumed_battery_capacity_kwh"
        ),
    ]


def dim_ev(evs: DataFrame, assumptions: Assumptions = Assumptions()) -> DataFrame:
    """Selected EVs with a vehicle id, registration date parts and assumed
    battery capacity (capacity x factor for a PHEV, rounded half up)."""
    a = assumption_literals(assumptions.quantized())
    return evs.where(F.col("vehicle_id").isNotNull()).select(*_dim_ev_columns(evs, a))


def scenario_dim_ev(evs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """``dim_ev`` under each stored scenario, prefixed by ``scenario_id``."""
    per = evs.where(F.col("vehicle_id").isNotNull()).withColumn(
        "s", F.explode(scenario_array(scenarios))
    )
    a = {n: F.col(f"s.{n}").cast(t) for n, t in ASSUMPTION_TYPES.items()}
    return per.select(F.col("s.scenario_id").alias("scenario_id"), *_dim_ev_columns(per, a))


def dim_month(spine: DataFrame) -> DataFrame:
    """The published calendar."""
    return spine.select(
        "month_date",
        "month_end_date",
        "month_key",
        "year_number",
        "month_number",
        "month_name_short",
        "day_in_month",
    )


def fct_mismatch(rate: DataFrame, boundaries: DataFrame, months: DataFrame) -> DataFrame:
    """Comparison rows with region display name and calendar month, highest
    ratio first, NULL ratios last.  A key listed by two boundary rows gives
    two rows."""
    names = boundaries.where(F.col("tla_name_key").isNotNull()).select(
        F.col("tla_name_key").alias("_key"), F.col("tla_name").alias("tla_display_name")
    )
    cal = months.select(F.col("month_date").alias("calendar_month_date"))
    joined = rate.join(names, rate["tla_name"] == names["_key"], "left").join(
        cal, rate["month_date"] == cal["calendar_month_date"], "left"
    )
    return joined.select(*FACT_COLUMNS).orderBy(
        F.desc_nulls_last("connector_output_to_ev_input_rate")
    )
