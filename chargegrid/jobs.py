"""Published queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw feeds as ``<table>.parquet``.  The functions here
only read the feeds and wire the models of ``chargegrid.plans`` together;
all the logic lives in the plans and operators.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.config import DEFAULT_CALENDAR, Assumptions, SupplyOptions
from chargegrid.operators import proximity
from chargegrid.operators.materialize import materialize
from chargegrid.operators.timeseries import month_spine as _spine
from chargegrid.plans import connectors as conn
from chargegrid.plans import demand as dem
from chargegrid.plans import (
    analytics, build, checks, coverage, feeds, history, marts, models, rate, refresh, regions, staging, supply, vehicles,
)
from chargegrid.session import shared_dir
from chargegrid.streaming import feeds as streams
from chargegrid.sources.feeds import read_demand_assumptions, read_feeds, table_path
from chargegrid.sources.publish import publish_sorted, publish_table, published

#: Rows in each file of the register sorted by region.
REGISTER_FILE_ROWS = 250_000


class Build:
    """Lazily staged models of one data folder, shared by the queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.feeds = read_feeds(spark, data_dir)
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, make) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = materialize(make())
        return self._memo[name]

    def stations(self) -> DataFrame:
        """Staged stations, parsed from JSON once and checkpointed: the
        connectors, the region assignment, the supply joins and the demand
        period all read them."""
        return self._once("stations", lambda: staging.stage_charging_stations(self.feeds.stations))

    def vehicles(self) -> DataFrame:
        return staging.stage_vehicle_register(self.feeds.vehicles)

    def vehicles_with_load(self) -> DataFrame:
        """Staged register rows keeping ``loaded_at``."""
        return staging.parse_vehicle_feed(self.feeds.vehicles)

    def boundaries(self) -> DataFrame:
        return staging.parse_region_boundaries(self.feeds.boundaries)

    def connectors(self, power_scale: int = 0) -> DataFrame:
        return conn.explode_connector_groups(self.stations(), power_scale)

    def connector_table(self) -> DataFrame:
        """Connector groups, checkpointed for queries that read them several times."""
        return self._once("connectors", lambda: self.connectors())

    def assignments(self) -> DataFrame:
        return self._once(
            "assignments",
            lambda: regions.assign_station_regions(self.stations(), self.boundaries()),
        )

    def evs(self) -> DataFrame:
        return vehicles.select_evs(self.vehicles())

    def ev_table(self) -> DataFrame:
        """Selected EVs, checkpointed for queries that read them several times."""
        return self._once("evs", self.evs)

    def spine(self) -> DataFrame:
        return _spine(self.spark, DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end)

    def supply(self, options: SupplyOptions = SupplyOptions()) -> DataFrame:
        return self._once(
            f"supply-{options}",
            lambda: supply.monthly_supply(
                self.connectors(options.power_scale), self.stations(), self.assignments(), options
            ),
        )

    def demand(self) -> DataFrame:
        return self._once("demand", lambda: dem.monthly_demand(self.vehicles(), self.stations()))

    def rate(self, options: SupplyOptions = SupplyOptions()) -> DataFrame:
        return self._once(
            f"rate-{options}",
            lambda: rate.supply_demand_rate(self.boundaries(), self.demand(), self.supply(options)),
        )

    def scenarios(self) -> DataFrame:
        return read_demand_assumptions(self.spark, table_path(self.data_dir, "demand_assumptions"))

    def current_stations(self) -> DataFrame:
        """Latest readable record of every station id (checkpointed)."""
        return self._once(
            "current_stations",
            lambda: feeds.current_stations(feeds.station_versions(self.feeds.stations)),
        )

    def chargers(self) -> DataFrame:
        """Current stations with a location and an operative connector (checkpointed)."""
        return self._once("chargers", lambda: coverage.operative_chargers(self.current_stations()))

    def current_vehicles(self) -> DataFrame:
        """Latest record of every vehicle id."""
        return feeds.current_vehicles(feeds.vehicle_versions(self.feeds.vehicles))

    def current_groups(self) -> DataFrame:
        """Connector groups of the current stations."""
        return conn.explode_connector_groups(self.current_stations())

    def current_assignments(self) -> DataFrame:
        """Region assignment of the current stations (checkpointed)."""
        return self._once(
            "current_assignments",
            lambda: regions.assign_station_regions(self.current_stations(), self.boundaries()),
        )


# Staging


def stage_charging_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station rows from the JSON feed."""
    return Build(spark, data_dir).stations()


def stage_vehicle_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised register rows with the registration month."""
    return Build(spark, data_dir).vehicles()


def stage_region_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned boundary rows with matching key and shape validity."""
    return staging.stage_region_boundaries(Build(spark, data_dir).feeds.boundaries)


# Connectors


def explode_connector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per packed connector group."""
    return Build(spark, data_dir).connectors()


def connector_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot status flags per connector group."""
    return conn.connector_status_flags(Build(spark, data_dir).connectors())


def unparsed_connector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector groups missing some of their five fields."""
    return conn.unparsed_connector_groups(Build(spark, data_dir).connectors())


def operative_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power and count of operative groups per station."""
    return conn.operative_station_summary(Build(spark, data_dir).feeds.stations)


def operative_summary_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the operative station summary: one row per station id."""
    return conn.operative_summary_checks(operative_station_summary(spark, data_dir))


# Regions


def assign_station_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-to-region rows from the point-in-polygon join."""
    return Build(spark, data_dir).assignments()


def matched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows inside a region with a code."""
    return regions.matched_stations(Build(spark, data_dir).assignments())


def duplicate_region_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations covered by more than one boundary row."""
    return regions.duplicate_region_matches(Build(spark, data_dir).assignments())


def region_boundary_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions that overlap, that border each other, or whose outline crosses itself."""
    return regions.region_boundary_topology(Build(spark, data_dir).boundaries())


# Vehicles


def select_evs(spark: SparkSession, data_dir: str) -> DataFrame:
    """BEV and PHEV rows of the register."""
    return Build(spark, data_dir).evs()


def unmatched_vehicle_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register region names that match no boundary key."""
    b = Build(spark, data_dir)
    return vehicles.unmatched_vehicle_regions(b.vehicles(), b.boundaries())


# Series and comparison


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supply calendar."""
    return Build(spark, data_dir).spine()


def monthly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, operative groups and theoretical output per region and month."""
    return Build(spark, data_dir).supply()


def monthly_supply_by_ascii_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supply keyed by the ASCII region key."""
    return Build(spark, data_dir).supply(SupplyOptions(region_column="tla_name_key"))


def monthly_supply_weighted_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supply counting every connector of a group."""
    return Build(spark, data_dir).supply(SupplyOptions(weight_by_count=True))


def monthly_supply_fractional_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supply with power kept to two decimal places."""
    return Build(spark, data_dir).supply(SupplyOptions(power_scale=2))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV counts and demand per region and month under default assumptions."""
    raw = read_feeds(spark, data_dir)
    return dem.monthly_demand(staging.stage_vehicle_register(raw.vehicles), staging.stage_charging_stations(raw.stations))


def supply_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply against demand for every official region and shared month."""
    return published(Build(spark, data_dir).rate(), _feed_root(spark, data_dir), "supply_demand_rate")


def supply_demand_rate_by_ascii_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison with supply matched to regions by ASCII key."""
    return Build(spark, data_dir).rate(SupplyOptions(region_column="tla_name_key"))


def scenario_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand under every stored assumption scenario."""
    b = Build(spark, data_dir)
    return dem.scenario_demand(b.vehicles(), b.stations(), b.scenarios())


def scenario_supply_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply/demand comparison under every stored assumption scenario."""
    b = Build(spark, data_dir)
    sd = dem.scenario_demand(b.vehicles(), b.stations(), b.scenarios())
    return rate.scenario_supply_demand_rate(b.boundaries(), sd, b.supply())


# Marts


def dim_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector dimension."""
    b = Build(spark, data_dir)
    found = marts.dim_connector(b.connectors(), b.assignments())
    return published(found, _feed_root(spark, data_dir), "dim_connector")


def dim_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV dimension under default assumptions."""
    return published(marts.dim_ev(Build(spark, data_dir).evs()), _feed_root(spark, data_dir), "dim_ev")


def scenario_dim_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV dimension under every stored scenario."""
    b = Build(spark, data_dir)
    return marts.scenario_dim_ev(b.evs(), b.scenarios())


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published calendar."""
    return marts.dim_month(Build(spark, data_dir).spine())


def fct_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-months of the comparison, highest ratio first."""
    b = Build(spark, data_dir)
    return marts.fct_mismatch(b.rate(), b.boundaries(), b.spine())


# Feed management


def _feed_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the current tables kept for one feed folder."""
    import hashlib

    return _mart_root(spark, f"current-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")


def upsert_vehicle_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the register feed into the current vehicle table (the latest
    record of each vehicle id); rows without a readable id go to a quarantine
    table.  Only loads later than those merged before are read into it, and only
    the buckets that their ids fall into are written."""
    root = f"{_feed_root(spark, data_dir)}/merged_register"
    state = refresh.apply_step(spark, {"vehicles": read_feeds(spark, data_dir).vehicles}, root)
    return refresh.kept_vehicles(spark, state)


def upsert_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the station feed into the current station table (the latest
    readable record of each station id) in the same way; unreadable records go
    to a quarantine table."""
    root = f"{_feed_root(spark, data_dir)}/merged_stations"
    state = refresh.apply_step(spark, {"stations": read_feeds(spark, data_dir).stations}, root)
    return feeds.station_versions(refresh.kept_stations(spark, state)).select(*feeds.CURRENT_STATION_COLUMNS)


def quarantine_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station feed records that cannot feed supply, with reasons; written
    to their own table."""
    b = Build(spark, data_dir)
    root = _feed_root(spark, data_dir)
    return published(feeds.quarantine_station_records(b.feeds.stations), root, "station_record_quarantine")


def vehicle_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids found in more than one register row."""
    return feeds.vehicle_duplicate_report(Build(spark, data_dir).feeds.vehicles)


def registration_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late register records land after registration, per load month."""
    return feeds.registration_lateness_profile(spark, Build(spark, data_dir).feeds.vehicles)


def connector_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector groups whose status changed between feed records."""
    return feeds.connector_status_changes(Build(spark, data_dir).feeds.stations)


def publish_register_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current register in files sorted by region, month and id, and
    list the files with their first and last rows."""
    order = {"district_name": "district_name", "first_registration_month_date": "month_date", "vehicle_id": "vehicle_id"}
    b = Build(spark, data_dir)
    files = publish_sorted(
        b.current_vehicles(), _feed_root(spark, data_dir), "register_by_region", list(order), REGISTER_FILE_ROWS, b.feeds.vehicles.count()
    )
    return files.select(
        "file_number", "row_count", *[F.col(f"{end}.{c}").alias(f"{end}_{name}") for end in ("first", "last") for c, name in order.items()]
    )


# History of the feeds


def vehicle_register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each vehicle's record with the time in which it was
    current, published as a table."""
    found = history.vehicle_register_history(Build(spark, data_dir).feeds.vehicles)
    return published(found, _feed_root(spark, data_dir), "vehicle_register_history")


def ev_registration_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later loads revised the EVs per region and registration month."""
    return history.ev_registration_revisions(spark, Build(spark, data_dir).feeds.vehicles)


def connector_availability_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that each operator's connector groups spent in each status."""
    return history.connector_availability_by_operator(Build(spark, data_dir).feeds.stations)


# Coverage of the regions


def charging_desert_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every map point of each region to the nearest operative
    charger."""
    b = Build(spark, data_dir)
    return coverage.charging_desert_map(b.boundaries(), b.chargers())


def plan_new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-five sites for new chargers, each farthest from all before."""
    return coverage.plan_new_stations(spark, charging_desert_map(spark, data_dir))


def station_load_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand on each charger if every driver used the nearest operative one."""
    b = Build(spark, data_dir)
    desert = materialize(coverage.charging_desert_map(b.boundaries(), b.chargers()))
    return coverage.station_load_estimate(b.demand(), desert, b.chargers())


# Reports on current tables


def median_operative_power_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and extremes of operative power per region."""
    b = Build(spark, data_dir)
    return analytics.median_operative_power_by_region(b.current_groups(), b.current_assignments())


def approx_power_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate power percentiles per region."""
    b = Build(spark, data_dir)
    return analytics.approx_power_percentiles_by_region(b.current_groups(), b.current_assignments())


def approx_distinct_models_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct make/model pairs per region."""
    return analytics.approx_distinct_models_by_region(Build(spark, data_dir).current_vehicles())


def approx_distinct_vehicles_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicle ids per load month."""
    b = Build(spark, data_dir)
    return analytics.approx_distinct_vehicles_by_load_month(spark, feeds.vehicle_versions(b.feeds.vehicles))


def station_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and operative groups per tenth-of-a-degree cell."""
    b = Build(spark, data_dir)
    return analytics.station_density_grid(b.current_stations(), b.current_groups())


def ev_share_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV share of new registrations per region and month."""
    return analytics.ev_share_by_region_month(Build(spark, data_dir).current_vehicles())


def fleet_mix_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles by region, registration year and motive power."""
    return analytics.fleet_mix_by_region_year(Build(spark, data_dir).current_vehicles())


def ev_model_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten EV models per registration year."""
    return analytics.ev_model_popularity(Build(spark, data_dir).current_vehicles())


def operator_connector_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and operative capacity per operator."""
    b = Build(spark, data_dir)
    return analytics.operator_connector_share(b.current_stations(), b.current_groups())


def connector_type_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector groups and connectors per region and type."""
    b = Build(spark, data_dir)
    return analytics.connector_type_mix_by_region(b.current_groups(), b.current_assignments())


def station_openings_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """New stations per region and year with a running total."""
    b = Build(spark, data_dir)
    return analytics.station_openings_by_region_year(b.current_stations(), b.current_assignments())


# Reports on the comparison


def top_undersupplied_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five regions furthest short of demand per month."""
    return analytics.top_undersupplied_regions(Build(spark, data_dir).rate())


def regions_without_operative_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with demand but no supply in the latest compared month."""
    return analytics.regions_without_operative_supply(Build(spark, data_dir).rate())


def yearly_supply_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly, per-region and overall supply and demand totals."""
    return analytics.yearly_supply_demand_rollup(Build(spark, data_dir).rate())


def ev_growth_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of the EV fleet per region."""
    return analytics.ev_growth_month_over_month(Build(spark, data_dir).demand())


def evs_per_operative_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative EVs per operative connector group per region-month."""
    b = Build(spark, data_dir)
    return analytics.evs_per_operative_connector(b.rate(), b.demand(), b.supply())


# Data checks


def _checks(b: Build, which: str) -> DataFrame:
    if which == "stations":
        return checks.station_checks(b.stations())
    if which == "vehicles":
        return checks.vehicle_checks(b.vehicles())
    if which == "connectors":
        return checks.connector_checks(b.connector_table())
    if which == "flags":
        return checks.status_flag_checks(conn.connector_status_flags(b.connector_table()))
    if which == "assignments":
        return checks.region_assignment_checks(
            b.assignments(), staging.stage_region_boundaries(b.feeds.boundaries)
        )
    if which == "evs":
        return checks.ev_checks(b.ev_table())
    if which == "spine":
        return checks.spine_checks(b.spine())
    if which == "supply":
        return checks.supply_checks(b.supply())
    if which == "demand":
        return checks.demand_checks(b.demand())
    if which == "rate":
        return checks.rate_checks(b.rate())
    if which == "dim_connector":
        return checks.dim_connector_checks(marts.dim_connector(b.connector_table(), b.assignments()))
    if which == "dim_ev":
        return checks.dim_ev_checks(marts.dim_ev(b.ev_table()))
    raise ValueError(which)


CHECKED_MODELS = [
    "stations",
    "vehicles",
    "connectors",
    "flags",
    "assignments",
    "evs",
    "spine",
    "supply",
    "demand",
    "rate",
    "dim_connector",
    "dim_ev",
]


def station_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the staged stations."""
    return _checks(Build(spark, data_dir), "stations")


def vehicle_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the staged register."""
    return _checks(Build(spark, data_dir), "vehicles")


def connector_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the connector groups."""
    return _checks(Build(spark, data_dir), "connectors")


def status_flag_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the status flags."""
    return _checks(Build(spark, data_dir), "flags")


def region_assignment_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the station-to-region rows."""
    return _checks(Build(spark, data_dir), "assignments")


def ev_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the selected EVs."""
    return _checks(Build(spark, data_dir), "evs")


def spine_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the month calendar."""
    return _checks(Build(spark, data_dir), "spine")


def supply_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the monthly supply."""
    return _checks(Build(spark, data_dir), "supply")


def demand_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the monthly demand."""
    return _checks(Build(spark, data_dir), "demand")


def rate_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the comparison."""
    return _checks(Build(spark, data_dir), "rate")


def dim_connector_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the connector dimension."""
    return _checks(Build(spark, data_dir), "dim_connector")


def dim_ev_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the EV dimension."""
    return _checks(Build(spark, data_dir), "dim_ev")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check of the build in one table, with ``passed``."""
    b = Build(spark, data_dir)
    parts = [_checks(b, m) for m in CHECKED_MODELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return published(checks.with_passed(out), _feed_root(spark, data_dir), "data_quality_report")


# Whole build


def _mart_root(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}"


def build_charging_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build and return the published mismatch fact."""
    feeds_ = read_feeds(spark, data_dir)
    return build.build_charging_mart(spark, feeds_, f"{_feed_root(spark, data_dir)}/charging_mart").fact


def refresh_charging_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loads that are new since the last run and return the comparison
    of the records that are then current."""
    return refresh.refresh_charging_mart(spark, read_feeds(spark, data_dir), f"{_feed_root(spark, data_dir)}/refresh")


# An alternative set of demand assumptions: larger batteries, longer monthly
# distance, a little less public charging.
ALTERNATIVE_ASSUMPTIONS = Assumptions(
    bev_battery_capacity_kwh=Decimal("75.00"),
    phev_capacity_factor=Decimal("0.4500"),
    monthly_distance_km=Decimal("1000.00"),
    range_per_charge_km=Decimal("450.00"),
    charging_efficiency=Decimal("0.8800"),
    public_charging_share=Decimal("0.8000"),
)


def rebuild_with_assumptions(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = ALTERNATIVE_ASSUMPTIONS
) -> DataFrame:
    """Comparison rebuilt under other demand assumptions."""
    feeds_ = read_feeds(spark, data_dir)
    return build.rebuild_with_assumptions(
        spark, feeds_, f"{_feed_root(spark, data_dir)}/charging_mart_alternative", assumptions
    )


# Load time used by the as-of demand query: the end of June 2022, UTC.
DEMAND_CUTOFF = dt.datetime(2022, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def demand_as_of_load_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand as it stood at ``DEMAND_CUTOFF`` (records loaded by then)."""
    return dem.demand_as_of(read_feeds(spark, data_dir), DEMAND_CUTOFF)


# Streams


def stream_vehicle_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV counts per region and month maintained from the register stream."""
    source = table_path(data_dir, "motor_vehicle_raw")
    return streams.stream_vehicle_register(spark, source, streams.job_root(spark, "vehicle_register", source))


def stream_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station table maintained from the station stream."""
    source = table_path(data_dir, "charging_station")
    return streams.stream_station_feed(spark, source, streams.job_root(spark, "station_feed", source))


def stream_registrations_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV registrations per region and month from the register stream, late records dropped."""
    source = table_path(data_dir, "motor_vehicle_raw")
    return streams.stream_registrations_with_watermark(
        spark, source, streams.job_root(spark, "registration_windows", source)
    )


# Proximity


def nearest_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current station's nearest other station and the distance (km)."""
    st = Build(spark, data_dir).current_stations()
    return proximity.nearest_neighbour(st, "station_id", "point_lat", "point_lon").select(
        "station_id", F.col("nearest_id").alias("nearest_station_id"), "distance_km"
    )


def charging_hub_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stations grouped into hubs of stations within 0.01 degree."""
    st = Build(spark, data_dir).current_stations()
    return proximity.close_components(st, "station_id", "point_lon", "point_lat").select(
        "station_id", F.col("component_id").alias("hub_id"), F.col("component_size").alias("hub_size")
    )


# Models


def _status_model(spark: SparkSession, data_dir: str) -> models.Imputation:
    b = Build(spark, data_dir)
    st = b.current_stations()
    return models.connector_status_imputation(conn.explode_connector_groups(st), st, b.current_assignments())


def connector_status_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted status of connector groups with Unknown status; the held-out
    accuracy is published beside the predictions."""
    result = _status_model(spark, data_dir)
    publish_table(result.accuracy, _feed_root(spark, data_dir), "connector_status_imputation_accuracy")
    return result.predictions


def connector_status_imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the predicted connector status is right on held-out groups."""
    return _status_model(spark, data_dir).accuracy


def motive_power_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted motive power of current vehicles where it is missing; the
    held-out accuracy is published beside the predictions."""
    result = models.motive_power_imputation(Build(spark, data_dir).current_vehicles())
    publish_table(result.accuracy, _feed_root(spark, data_dir), "motive_power_imputation_accuracy")
    return result.predictions


def motive_power_imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the predicted motive power is right on held-out vehicles."""
    return models.motive_power_imputation(Build(spark, data_dir).current_vehicles()).accuracy


def station_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stations clustered into service areas."""
    return models.station_clusters_kmeans(Build(spark, data_dir).current_stations())


def ev_registration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecast of new EV registrations per region."""
    return models.ev_registration_forecast(Build(spark, data_dir).current_vehicles())


def charging_shortfall_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging demand beyond the output of today's chargers, per region and
    month of the coming year."""
    b = Build(spark, data_dir)
    evs = materialize(b.current_vehicles().where(F.col("motive_power").isin(vehicles.EV_POWERS)))
    return models.charging_shortfall_forecast(evs, b.chargers(), b.current_assignments(), rate.official_regions(b.boundaries()))
