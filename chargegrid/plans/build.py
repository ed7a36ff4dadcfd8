"""The whole build, from the three raw feeds to the published marts.

Stage the feeds, assign stations to regions, build supply and demand, compare
them, publish the comparison and the two dimensions as versioned tables, the
calendar and staging results as views, run every declared data check into a
report table, and return the mismatch fact read back from the published
tables.  Each table is replaced whole by a new version, so reruns are
idempotent and a stopped run leaves the previous versions in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargegrid.config import DEFAULT_CALENDAR, Assumptions
from chargegrid.operators.materialize import materialize
from chargegrid.operators.timeseries import month_spine
from chargegrid.plans import checks, connectors, demand, marts, rate, regions, staging, supply
from chargegrid.plans.vehicles import select_evs
from chargegrid.sources.feeds import RawFeeds
from chargegrid.sources.publish import publish_table, publish_view, published


@dataclass
class BuildResult:
    fact: DataFrame
    report: DataFrame
    tables: dict[str, str]


def build_charging_mart(
    spark: SparkSession,
    feeds: RawFeeds,
    root: str,
    assumptions: Assumptions = Assumptions(),
) -> BuildResult:
    """Run the build and publish its outputs under ``root``."""
    stations = materialize(staging.stage_charging_stations(feeds.stations))
    vehicles = staging.stage_vehicle_register(feeds.vehicles)
    parsed_regions = staging.parse_region_boundaries(feeds.boundaries)
    region_rows = staging.stage_region_boundaries(feeds.boundaries)
    groups = connectors.explode_connector_groups(stations)
    flags = connectors.connector_status_flags(groups)
    assignments = materialize(regions.assign_station_regions(stations, parsed_regions))
    evs = select_evs(vehicles)
    spine = month_spine(spark, DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end)
    monthly_supply = materialize(supply.monthly_supply(groups, stations, assignments))
    monthly_demand = materialize(demand.monthly_demand(vehicles, stations, assumptions))
    comparison = rate.supply_demand_rate(region_rows, monthly_demand, monthly_supply)
    dim_connector = marts.dim_connector(groups, assignments)
    dim_ev = marts.dim_ev(evs, assumptions)
    dim_month = marts.dim_month(spine)

    for name, df in [
        ("stage_charging_stations", stations),
        ("stage_vehicle_register", vehicles),
        ("stage_region_boundaries", region_rows),
        ("dim_month", dim_month),
    ]:
        publish_view(df, name)
    tables = {
        "supply_demand_rate": publish_table(comparison, root, "supply_demand_rate"),
        "dim_connector": publish_table(dim_connector, root, "dim_connector"),
        "dim_ev": publish_table(dim_ev, root, "dim_ev"),
    }
    published_rate, published_connector, published_ev = (spark.read.parquet(p) for p in tables.values())

    parts = [
        checks.station_checks(stations),
        checks.vehicle_checks(vehicles),
        checks.connector_checks(groups),
        checks.status_flag_checks(flags),
        checks.region_assignment_checks(assignments, region_rows),
        checks.ev_checks(evs),
        checks.spine_checks(spine),
        checks.supply_checks(monthly_supply),
        checks.demand_checks(monthly_demand),
        checks.rate_checks(published_rate),
        checks.dim_connector_checks(published_connector),
        checks.dim_ev_checks(published_ev),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    tables["data_quality_report"] = publish_table(
        checks.with_passed(report), root, "data_quality_report"
    )
    fact = marts.fct_mismatch(published_rate, region_rows, dim_month)
    return BuildResult(
        fact=fact, report=spark.read.parquet(tables["data_quality_report"]), tables=tables
    )


def rebuild_with_assumptions(
    spark: SparkSession, feeds: RawFeeds, root: str, assumptions: Assumptions
) -> DataFrame:
    """Rebuild demand, the EV dimension and the comparison under one set of
    assumptions, publish the two tables, and return the comparison."""
    stations = materialize(staging.stage_charging_stations(feeds.stations))
    vehicles = staging.stage_vehicle_register(feeds.vehicles)
    parsed_regions = staging.parse_region_boundaries(feeds.boundaries)
    region_rows = staging.stage_region_boundaries(feeds.boundaries)
    groups = connectors.explode_connector_groups(stations)
    assignments = regions.assign_station_regions(stations, parsed_regions)
    monthly_supply = supply.monthly_supply(groups, stations, assignments)
    monthly_demand = demand.monthly_demand(vehicles, stations, assumptions)
    comparison = rate.supply_demand_rate(region_rows, monthly_demand, monthly_supply)
    publish_table(marts.dim_ev(select_evs(vehicles), assumptions), root, "dim_ev")
    return published(comparison, root, "supply_demand_rate")
