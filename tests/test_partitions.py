"""Large tables are dealt out in more partitions, not in larger ones."""

import datetime as dt

import pytest

from chargegrid.operators import partitions
from chargegrid.plans import feeds, history
from chargegrid.sources import publish
from chargegrid.sources.schemas import MOTOR_VEHICLE_RAW


@pytest.fixture
def register(spark, monkeypatch):
    """100 vehicles, where a partition may have five."""
    monkeypatch.setattr(partitions, "ROWS", 5)
    at = dt.datetime(2020, 1, 1)
    rows = [(str(k), "x", "ELECTRIC", "2019", "5", "a", "b", "c", "d", at) for k in range(100)]
    return spark.createDataFrame(rows, MOTOR_VEHICLE_RAW)


def test_current_vehicles(register):
    current = feeds.current_vehicles(feeds.vehicle_versions(register))
    assert current.rdd.getNumPartitions() == 20 and current.count() == 100


def test_history_and_duplicates(register):
    assert history.vehicle_register_history(register).rdd.getNumPartitions() == 20
    assert feeds.vehicle_duplicate_report(register.union(register)).rdd.getNumPartitions() == 40


def test_sorted_ranges(register, tmp_path, monkeypatch):
    ranges, write = [], publish.materialize
    monkeypatch.setattr(publish, "materialize", lambda df: ranges.append(write(df)) or ranges[-1])
    files = publish.publish_sorted(register, str(tmp_path), "register", ["objectid"], 30, at_most=100)
    assert sorted(r.row_count for r in files.collect()) == [10, 30, 30, 30]
    assert ranges[0].select("range").distinct().count() == 20


def test_no_more_partitions_than_are_written_directly(spark, register, monkeypatch):
    """Beyond that number, tasks would sort all that they read in memory."""
    monkeypatch.setattr(partitions, "DIRECT", 10)
    current = feeds.current_vehicles(feeds.vehicle_versions(register))
    assert current.rdd.getNumPartitions() == 10 and current.count() == 100
    assert partitions.partitions_for(spark, 5) == partitions.partitions_for(spark, 40) == []
    monkeypatch.setattr(partitions, "DIRECT", 6)  # fewer than the session's own number
    assert partitions.partitions_for(spark, 10) == [6]
    monkeypatch.setattr(partitions, "MOST_ROWS", 10)
    assert partitions.partitions_for(spark, 100) == [10]
