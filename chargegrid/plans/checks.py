"""The declared data checks of every model of the build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.operators.quality import (
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from chargegrid.plans.demand import DEMAND_COLUMNS
from chargegrid.plans.supply import SUPPLY_COLUMNS


def station_checks(stations: DataFrame) -> DataFrame:
    rules = not_null(
        "station_id",
        "latitude",
        "longitude",
        "first_operation_date",
        "station_global_id",
        "first_operational_month",
        "point_lon",
    ) + unique("station_id", "station_global_id")
    return run_checks(stations, "stage_charging_stations", rules)


def vehicle_checks(vehicles: DataFrame) -> DataFrame:
    return run_checks(
        vehicles, "stage_vehicle_register", not_null("vehicle_id") + unique("vehicle_id")
    )


def connector_checks(connectors: DataFrame) -> DataFrame:
    rules = not_null(
        "connector_config_id",
        "station_id",
        "first_operational_month",
        "connector_group_number",
        "connector_raw",
        "current_type",
        "power_kw",
        "connector_type",
        "connector_status",
        "connector_count",
    ) + unique("connector_config_id")
    return run_checks(connectors, "explode_connector_groups", rules)


def status_flag_checks(flags: DataFrame) -> DataFrame:
    names = ["active_connector", "negative_connector", "unknown_status"]
    rules = (
        not_null("connector_config_id", "first_operational_month", *names)
        + unique("connector_config_id")
        + [accepted_values(n, [0, 1]) for n in names]
    )
    return run_checks(flags, "connector_status_flags", rules)


def region_assignment_checks(assignments: DataFrame, regions: DataFrame) -> DataFrame:
    rules = (
        not_null("station_id", "station_global_id", "mapping_status")
        + unique("station_id", "station_global_id")
        + [
            accepted_values("mapping_status", ["MATCHED", "UNMATCHED"]),
            relationships("tla_code", regions, "tla_code"),
        ]
    )
    return run_checks(assignments, "assign_station_regions", rules)


def ev_checks(evs: DataFrame) -> DataFrame:
    rules = (
        not_null("vehicle_id", "first_registration_month_date", "ev_type")
        + unique("vehicle_id")
        + [
            accepted_values("motive_power", ["ELECTRIC", "PLUGIN PETROL HYBRID"]),
            accepted_values("ev_type", ["BEV", "PHEV"]),
        ]
    )
    return run_checks(evs, "select_evs", rules)


def spine_checks(spine: DataFrame) -> DataFrame:
    rules = (
        not_null("month_date", "month_end_date", "month_key", "year_number", "month_number")
        + unique("month_date", "month_end_date", "month_key")
        + [accepted_values("month_number", list(range(1, 13)))]
    )
    return run_checks(spine, "month_spine", rules)


def supply_checks(supply: DataFrame) -> DataFrame:
    cols = ["tla_name", "month_date", *[c for c in SUPPLY_COLUMNS if c not in ("tla_name", "month_date")]]
    return run_checks(supply, "monthly_supply", not_null(*cols))


def demand_checks(demand: DataFrame) -> DataFrame:
    return run_checks(demand, "monthly_demand", not_null(*DEMAND_COLUMNS))


def rate_checks(rate: DataFrame) -> DataFrame:
    rules = not_null("rate_sk", "tla_name", "month_date") + unique("rate_sk")
    return run_checks(rate, "supply_demand_rate", rules)


def dim_connector_checks(dim: DataFrame) -> DataFrame:
    rules = not_null("connector_key", "connector_config_id", "station_id") + unique(
        "connector_key", "connector_config_id"
    )
    return run_checks(dim, "dim_connector", rules)


def dim_ev_checks(dim: DataFrame) -> DataFrame:
    rules = (
        not_null(
            "vehicle_id",
            "ev_type",
            "first_registration_month_date",
            "first_registration_year",
            "first_registration_month",
            "assumed_bev_battery_capacity_kwh",
            "assumed_phev_capacity_factor",
            "assumed_monthly_distance_km",
            "assumed_range_per_charge_km",
            "vehicle_capacity_factor",
            "assumed_battery_capacity_kwh",
        )
        + unique("vehicle_id")
        + [accepted_values("ev_type", ["BEV", "PHEV"])]
    )
    return run_checks(dim, "dim_ev", rules)


def with_passed(report: DataFrame) -> DataFrame:
    """Add ``passed`` = (failures = 0)."""
    return report.withColumn("passed", F.col("failures") == 0)
