"""The comparison kept up to date by loads equals one computation over the
reduced feeds, whatever the steps, stops and repeats."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from chargegrid import jobs
from chargegrid.operators.latest import latest_per_key
from chargegrid.plans import feeds, refresh
from chargegrid.session import shared_dir
from chargegrid.sources.feeds import RawFeeds
from tests.compare import multiset


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return jobs.Build(spark, os.path.join(data_root, "odd")).feeds


@pytest.fixture(scope="module")
def expected(spark, raw, data_root):
    """The plain models over one raw row for each id."""
    order = ["loaded_at", *[f"raw_{c}" for c in feeds.VEHICLE_RAW_TEXT]]
    kept = latest_per_key(feeds.vehicle_versions(raw.vehicles), "vehicle_id", order, [])
    vehicles = kept.select(*[F.col(f"raw_{c}").alias(c) for c in feeds.VEHICLE_RAW_TEXT], "loaded_at")
    readable = feeds.station_versions(raw.stations).where("json_ok")
    stations = latest_per_key(readable, "station_id", ["loaded_at", "station_cols"], []).select("station_cols", "loaded_at")
    build = jobs.Build(spark, os.path.join(data_root, "odd"))
    build.feeds = RawFeeds(vehicles, stations, raw.boundaries)
    return multiset(build.rate().collect())


def test_steps_stops_and_repeats(spark, raw, expected, tmp_path, monkeypatch):
    root = str(tmp_path / "mart")
    cuts = refresh.load_steps([raw.vehicles, raw.stations], None, 3)
    state = refresh.apply_loads(spark, raw, root, cuts[0])
    # A stop before the ledger is written leaves the state as it was.
    publish = refresh.publish_table
    monkeypatch.setattr(refresh, "publish_table", lambda df, root, name: 1 / 0 if name == "ledger" else publish(df, root, name))
    with pytest.raises(ZeroDivisionError):
        refresh.apply_loads(spark, raw, root, cuts[1])
    monkeypatch.undo()
    assert refresh.read_state(spark, root)[:2] == state[:2]
    assert multiset(refresh.refresh_charging_mart(spark, raw, root, steps=1).collect()) == expected
    # Nothing is new now; applied by force, the same loads change nothing.
    done = refresh.read_state(spark, root)
    assert refresh.apply_loads(spark, raw, root)[:2] == done[:2]
    monkeypatch.setattr(refresh, "read_state", lambda *_: done._replace(through={}))
    refresh.apply_loads(spark, raw, root)
    monkeypatch.undo()
    assert multiset(refresh.read_state(spark, root).counts.collect()) == multiset(done.counts.collect())


def test_untouched_buckets_keep_their_files(spark, raw, tmp_path):
    root = str(tmp_path / "mart")
    first = refresh.apply_loads(spark, raw, root)
    one = raw.vehicles.where("objectid is not null and try_cast(objectid as bigint) is not null").limit(1)
    later = one.withColumn("loaded_at", F.lit("2030-01-01").cast("timestamp"))
    second = refresh.apply_loads(spark, RawFeeds(later, raw.stations.limit(0), raw.boundaries), root)
    changed = [k for k, f in second.folders["vehicles"].items() if first.folders["vehicles"][k] != f]
    assert len(changed) == 1 and second.folders["stations"] == first.folders["stations"]


def test_a_feed_that_lags_behind_the_other_is_not_skipped(spark, raw, tmp_path):
    """Newer station loads are applied before older loads of the register."""
    root, late = str(tmp_path / "mart"), str(tmp_path / "late")
    middle = refresh.load_steps([raw.vehicles], None, 2)[0]
    refresh.apply_loads(spark, RawFeeds(raw.vehicles.where(F.col("loaded_at") <= middle), raw.stations, raw.boundaries), late)
    lagging = refresh.apply_loads(spark, raw, late)
    whole = refresh.apply_loads(spark, raw, root)
    assert lagging.through == whole.through
    assert multiset(lagging.counts.collect()) == multiset(whole.counts.collect())
    assert refresh.kept_vehicles(spark, lagging).count() == refresh.kept_vehicles(spark, whole).count()


def test_no_loads(spark, raw, tmp_path):
    empty = RawFeeds(raw.vehicles.limit(0), raw.stations.limit(0), raw.boundaries)
    assert refresh.refresh_charging_mart(spark, empty, str(tmp_path / "mart")).count() == 0


def test_loads_are_not_kept_as_checkpoints(spark, raw, tmp_path):
    """A checkpoint of the register takes many times the room of the register."""
    root, kept = tmp_path / "mart", os.path.join(shared_dir(spark), "*", "rdd-*")
    before = set(glob.glob(kept))
    refresh.apply_step(spark, {"vehicles": raw.vehicles, "stations": raw.stations}, str(root))
    assert set(glob.glob(kept)) <= before
    assert not list(root.glob("loads-*"))
