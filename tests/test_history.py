"""Record versions, revisions and status times against a plain replay of the
loads, one id at a time."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chargegrid import jobs
from chargegrid.plans import feeds, history
from chargegrid.plans.staging import VEHICLE_COLUMNS
from chargegrid.sources.schemas import CHARGING_STATION, MOTOR_VEHICLE_RAW

EVS = ("ELECTRIC", "PLUGIN PETROL HYBRID")


@pytest.fixture(scope="module")
def loads(spark, data_root):
    """Per vehicle: its preferred record of each load time, in order."""
    raw = jobs.Build(spark, os.path.join(data_root, "odd")).feeds.vehicles
    best = defaultdict(dict)
    for r in feeds.vehicle_versions(raw).where("vehicle_id is not null").collect():
        rank = tuple((r[f"raw_{c}"] is not None, r[f"raw_{c}"] or "") for c in feeds.VEHICLE_RAW_TEXT)
        held = best[r.vehicle_id].get(r.loaded_at)
        if held is None or rank > held[0]:
            best[r.vehicle_id][r.loaded_at] = (rank, tuple(r[c] for c in VEHICLE_COLUMNS[1:]))
    return raw, {v: sorted((t, row) for t, (_, row) in at.items()) for v, at in best.items()}


def test_history_matches_a_replay(loads):
    raw, per_vehicle = loads
    expected = set()
    for vehicle, records in per_vehicle.items():
        starts = [(t, row) for k, (t, row) in enumerate(records) if not k or row != records[k - 1][1]]
        ends = [t for t, _ in starts[1:]] + [None]
        expected |= {(vehicle, k + 1, t, end, end is None, *row) for k, ((t, row), end) in enumerate(zip(starts, ends))}
    found = [tuple(r) for r in history.vehicle_register_history(raw).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[1] > 1 for r in found)
    again = history.vehicle_register_history(raw.union(raw)).collect()
    assert {tuple(r) for r in again} == expected and len(again) == len(expected)


def test_values_that_return_are_a_new_version(spark):
    day = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    rows = [("7", tla, "ELECTRIC", "2019", "5", "a", "b", "c", "d", t) for tla, t in zip(("x", "y", "x", " X"), day)]
    found = history.vehicle_register_history(spark.createDataFrame(rows, MOTOR_VEHICLE_RAW)).orderBy("version_number").collect()
    assert [(r.version_number, r.valid_from, r.valid_to, r.district_name) for r in found] == [
        (1, day[0], day[1], "X"), (2, day[1], day[2], "Y"), (3, day[2], None, "X"),
    ]


def test_revisions_match_a_replay(spark, loads):
    raw, per_vehicle = loads
    change = Counter()
    for records in per_vehicle.values():
        place = None
        by_month = {t.date().replace(day=1): row for t, row in records}
        for month, row in sorted(by_month.items()):
            new = (row[0], row[8]) if row[1] in EVS and row[0] is not None and row[8] is not None else None
            if new != place:
                change.update({(new, month): 1} if new else {})
                change.subtract({(place, month): 1} if place else {})
            place = new
    expected, total = set(), Counter()
    for (place, month), n in sorted(change.items(), key=lambda x: x[0][1]):
        total[place] += n
        if n:
            expected.add((*place, month, total[place], n))
    found = [tuple(r) for r in history.ev_registration_revisions(spark, raw).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[4] < 0 for r in found)


def test_hours_in_each_status(spark):
    """One station changes a group, one comes twice; a broken record sets the end."""
    def record(station, operator, *statuses):
        groups = ",".join("{AC, 7 kW, Type 2, Status: %s, Count:1}" % s for s in statuses)
        return '{"OBJECTID": %s, "OPERATOR": "%s", "connectorsList": "%s"}' % (station, operator, groups)

    hour = [dt.datetime(2021, 3, 1, h) for h in range(24)]
    rows = [
        (record(1, "volt", "Operative", "Inoperative"), hour[0]),
        (record(1, " Volt ", "Operative", "Operative"), hour[4]),
        (record(2, "volt", "Planned"), hour[5]),
        (record(2, "volt", "Planned"), hour[5]),
        (record(3, "", "Unknown"), hour[9]),
        ("broken", hour[10]),
    ]
    found = history.connector_availability_by_operator(spark.createDataFrame(rows, CHARGING_STATION)).collect()
    got = {r.operator_key: tuple(r)[1:] for r in found}
    assert got == {"VOLT": (16.0, 4.0, 5.0, 0.8), "UNKNOWN": (0.0, 0.0, 1.0, None)}
    assert history.connector_availability_by_operator(spark.createDataFrame([], CHARGING_STATION)).count() == 0


def test_history_shuffles_the_records_once(spark):
    found = history.vehicle_register_history(spark.createDataFrame([], MOTOR_VEHICLE_RAW))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
