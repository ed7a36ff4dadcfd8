"""The supply and demand comparison, kept up to date load by load.

Between loads the job keeps the current raw record of every vehicle and station
in bucketed tables, and the number of vehicles per region, registration month
and type.  A load rewrites the buckets that its ids fall into; the counts lose
what those buckets held before and gain what they hold now, so neither the
register nor its history is read again.

Each step ends by writing its ledger: the load time it reached in each feed, the
folders of both tables and the counts.  A run starts from the newest ledger that was
written whole.  So a stop half-way costs one step, and a load that the ledger covers
is not applied again; if one came anyway, the merge would change nothing.  A feed
that lags behind the other one is taken up where it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.operators.latest import latest_per_key
from chargegrid.operators.materialize import materialize
from chargegrid.plans import connectors, demand, feeds, rate, regions, staging, supply
from chargegrid.plans.vehicles import ev_type
from chargegrid.sources.buckets import merge_buckets, read_buckets
from chargegrid.sources.feeds import RawFeeds
from chargegrid.sources.publish import latest_version, publish_table, published, remove_made
from chargegrid.sources.schemas import CHARGING_STATION, MOTOR_VEHICLE_RAW

#: Buckets of the vehicle table and of the station table.
BUCKETS = {"vehicles": 64, "stations": 8}
KEYS = {"vehicles": "vehicle_id", "stations": "station_id"}
RAW = {"vehicles": MOTOR_VEHICLE_RAW, "stations": CHARGING_STATION}
#: Raw rows with their id.
KEYED = {t: T.StructType([T.StructField(KEYS[t], T.LongType()), *RAW[t].fields]) for t in KEYS}
LEDGER = "through timestamp, table string, bucket int, folder string"


class State(NamedTuple):
    """What one ledger says: the loads of a table up to its ``through`` are applied."""

    through: dict[str, dt.datetime]
    folders: dict[str, dict[int, str]]
    counts: DataFrame


def _keyed(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows with their id, NULL for those that cannot be keyed."""
    if table == "vehicles":
        found = staging.parse_vehicle_feed(raw, keep_raw=True).select(
            "vehicle_id", *[F.col(f"raw_{c}").alias(c) for c in feeds.VEHICLE_RAW_TEXT], "loaded_at"
        )
    else:
        found = feeds.station_versions(raw).select(
            F.when(F.col("json_ok"), F.col("station_id")).alias("station_id"), "station_cols", "loaded_at"
        )
    return found


def _latest(table: str):
    order = ["loaded_at", *[f.name for f in RAW[table].fields if f.name != "loaded_at"]]

    def merge(rows: DataFrame) -> DataFrame:
        dealt_by = [c for c in ("bucket", "part") if c in rows.columns]
        return latest_per_key(rows, KEYS[table], order, [], within=dealt_by).drop("part")

    return merge


def _counts(vehicles: DataFrame, sign: int) -> DataFrame:
    """Signed numbers of vehicles per region, registration month and type."""
    staged = staging.parse_vehicle_feed(vehicles.drop("vehicle_id"))
    return staged.groupBy(
        F.col("district_name").alias("tla_name"),
        F.col("first_registration_month_date").alias("month"),
        ev_type(F.col("motive_power")).alias("ev_type"),
    ).agg((F.count(F.lit(1)) * sign).alias("n"))


def read_state(spark: SparkSession, root: str) -> State:
    """The newest state, or an empty one."""
    ledger = latest_version(spark, root, "ledger")
    if ledger is None:
        nothing = _counts(spark.createDataFrame([], RAW["vehicles"]).withColumn("vehicle_id", F.lit(0)), 1)
        return State({}, {t: {} for t in KEYS}, nothing)
    # One row for each bucket, one for each table and one for the counts.
    rows = spark.read.schema(LEDGER).parquet(ledger).collect()
    folders = {t: {r["bucket"]: r["folder"] for r in rows if r["table"] == t and r["folder"]} for t in KEYS}
    counts = next(r["folder"] for r in rows if r["table"] == "counts")
    return State({r["table"]: r["through"] for r in rows if r["through"] and r["table"] in KEYS}, folders, spark.read.parquet(counts))


def _waiting(raw: dict[str, DataFrame], state: State) -> dict[str, DataFrame]:
    """The rows of each feed that are loaded after those applied."""
    return {t: df.where(F.col("loaded_at") > F.lit(state.through[t])) if t in state.through else df for t, df in raw.items()}


def apply_loads(spark: SparkSession, raw: RawFeeds, root: str, through: dt.datetime | None = None) -> State:
    """Apply the loads of both feeds as one step, see :func:`apply_step`."""
    return apply_step(spark, {"vehicles": raw.vehicles, "stations": raw.stations}, root, through)


def apply_step(spark: SparkSession, raw: dict[str, DataFrame], root: str, through: dt.datetime | None = None) -> State:
    """Apply all loads after the ledger's up to ``through`` (all that there are
    by default) as one step.  ``raw`` has the feed of ``vehicles``, of
    ``stations`` or both.  Rows without a readable id are published as quarantine
    tables."""
    state = read_state(spark, root)
    new, reached = {}, {}
    for table, df in _waiting(raw, state).items():
        if through is not None:
            df = df.where(F.col("loaded_at") <= F.lit(through))
        if last := df.agg(F.max("loaded_at")).first()[0]:
            new[table], reached[table] = df, last
    if not new:
        return state
    folders, merges = dict(state.folders), {}
    for table, df in new.items():
        loads = f"{root}/loads-{uuid.uuid4().hex}"
        # As Parquet: a checkpoint of these rows is many times larger.
        _keyed(df, table).write.parquet(loads)
        keyed = spark.read.schema(KEYED[table]).parquet(loads)
        known = F.col(KEYS[table]).isNotNull()
        merges[table] = merge_buckets(
            keyed.where(known), KEYS[table], _latest(table), f"{root}/{table}", state.folders[table], BUCKETS[table]
        )
        folders[table] = merges[table].folders
        publish_table(keyed.where(~known).drop(KEYS[table]), root, f"quarantine_{table}")
        remove_made(spark, loads)
    counts = state.counts
    if moved := merges.get("vehicles"):
        changed = counts.unionByName(_counts(moved.before, -1)).unionByName(_counts(moved.after, 1))
        counts = changed.groupBy("tla_name", "month", "ev_type").agg(F.sum("n").alias("n")).where("n <> 0")
    rows = [(None, "counts", None, publish_table(counts, root, "counts"))]
    rows += [(t, table, None, None) for table, t in (state.through | reached).items()]
    rows += [(None, t, k, f) for t, held in folders.items() for k, f in held.items()]
    publish_table(spark.createDataFrame(rows, LEDGER).coalesce(1), root, "ledger")
    return read_state(spark, root)


class Superseded:
    """Removes bucket folders that this run has made and that neither the last
    nor the next to last ledger names any more."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def after_step(self, spark: SparkSession, before: State, after: State) -> None:
        old, new = ({f for held in s.folders.values() for f in held.values()} for s in (before, after))
        self._made |= new - old
        for folder in self._made - new - old:
            remove_made(spark, folder)
        self._made &= new | old


def load_steps(tables: list[DataFrame], after: dt.datetime | None, steps: int) -> list[dt.datetime]:
    """Load times that cut the rows loaded after ``after`` into about equal
    steps; the last one is that of the latest load."""
    times = reduce(DataFrame.union, [t.select("loaded_at") for t in tables])
    if after is not None:
        times = times.where(F.col("loaded_at") > F.lit(after))
    shares = [(k + 1) / steps for k in range(steps)]
    found = times.agg(
        F.percentile_approx(F.unix_micros("loaded_at"), shares, 1000).alias("t"), F.max("loaded_at").alias("last")
    ).select(F.transform("t", lambda t: F.timestamp_micros(t)).alias("t"), "last").first()
    return sorted({*found["t"], found["last"]}) if found["last"] else []


def kept_vehicles(spark: SparkSession, state: State) -> DataFrame:
    """The current record of every vehicle, staged."""
    kept = read_buckets(spark, state.folders["vehicles"], KEYED["vehicles"])
    return staging.parse_vehicle_feed(kept.drop("vehicle_id")).select(*feeds.CURRENT_VEHICLE_COLUMNS)


def kept_stations(spark: SparkSession, state: State) -> DataFrame:
    """The current record of every station, as it came."""
    return read_buckets(spark, state.folders["stations"], "station_id long, station_cols string, loaded_at timestamp").drop("station_id")


def current_comparison(spark: SparkSession, state: State, boundaries: DataFrame) -> DataFrame:
    """The comparison from the current records alone."""
    shapes = staging.parse_region_boundaries(boundaries)
    stations = materialize(staging.stage_charging_stations(kept_stations(spark, state)))
    assigned = materialize(regions.assign_station_regions(stations, shapes))
    output = materialize(supply.monthly_supply(connectors.explode_connector_groups(stations), stations, assigned))
    return rate.supply_demand_rate(shapes, materialize(demand.demand_from_registrations(state.counts, stations)), output)


def refresh_charging_mart(spark: SparkSession, raw: RawFeeds, root: str, steps: int = 3) -> DataFrame:
    """Apply the loads that have come since the last run, oldest first, and
    publish the comparison of the records that are then current."""
    state, superseded = read_state(spark, root), Superseded()
    waiting = _waiting({"vehicles": raw.vehicles, "stations": raw.stations}, state)
    for through in load_steps(list(waiting.values()), None, steps):
        before, state = state, apply_loads(spark, raw, root, through)
        superseded.after_step(spark, before, state)
    return published(current_comparison(spark, state, raw.boundaries), root, "supply_demand_rate")
