"""Latest-record merges: idempotent, independent of batch split, and equal
to a plain per-id choice computed in Python."""

import os

from pyspark.sql import functions as F

from chargegrid import jobs
from chargegrid.plans import feeds, refresh
from chargegrid.sources.buckets import bucket_of
from chargegrid.sources.schemas import MOTOR_VEHICLE_RAW
from tests.compare import multiset


def merged(spark, table, raw, root):
    """State after merging the loads before and after the middle one, then all again."""
    dates = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    early = F.col("loaded_at") < dates[len(dates) // 2]
    for part in (raw.where(early), raw.where(~early), raw):
        state = refresh.apply_step(spark, {table: part}, root)
    return state


def test_vehicle_merge_is_split_and_rerun_invariant(spark, data_root, tmp_path):
    raw = jobs.Build(spark, os.path.join(data_root, "odd")).feeds.vehicles
    want = multiset(feeds.current_vehicles(feeds.vehicle_versions(raw)).collect())
    assert multiset(refresh.kept_vehicles(spark, merged(spark, "vehicles", raw, str(tmp_path))).collect()) == want
    for _ in range(2):
        assert multiset(jobs.upsert_vehicle_register(spark, os.path.join(data_root, "odd")).collect()) == want


def test_current_vehicles_match_python_choice(spark, data_root):
    raw = jobs.Build(spark, os.path.join(data_root, "odd")).feeds.vehicles
    versions = feeds.vehicle_versions(raw).collect()
    best = {}
    for r in versions:
        if r.vehicle_id is None:
            continue
        key = (r.loaded_at, *[(v is not None, v or "") for v in (r[f"raw_{c}"] for c in feeds.VEHICLE_RAW_TEXT)])
        if r.vehicle_id not in best or key > best[r.vehicle_id][0]:
            best[r.vehicle_id] = (key, r)
    got = {r.vehicle_id: r for r in feeds.current_vehicles(feeds.vehicle_versions(raw)).collect()}
    assert set(got) == set(best)
    for vid, (_, r) in best.items():
        assert got[vid].district_name == r.district_name
        assert got[vid].motive_power == r.motive_power
        assert got[vid].first_registration_month_date == r.first_registration_month_date
        assert got[vid].loaded_at == r.loaded_at


def test_station_merge_is_split_and_rerun_invariant(spark, data_root, tmp_path):
    raw = jobs.Build(spark, os.path.join(data_root, "odd")).feeds.stations
    want = multiset(feeds.current_stations(feeds.station_versions(raw)).collect())
    kept = refresh.kept_stations(spark, merged(spark, "stations", raw, str(tmp_path)))
    assert multiset(feeds.station_versions(kept).select(*feeds.CURRENT_STATION_COLUMNS).collect()) == want
    for _ in range(2):
        assert multiset(jobs.upsert_station_feed(spark, os.path.join(data_root, "odd")).collect()) == want


def test_quarantine_reasons(spark):
    # Made-up feed records for the test, one per kind of defect.
    rows = [
        ("not json",),
        ('{"OBJECTID": 1, "latitude": "-36.5", "longitude": "174.5", "dateFirstOperational": "1/1/2020", '
         '"connectorsList": "{AC, 7 kW, T2, Status: Operative, Count:1}, {AC, 7 kW, T2, Status: Operative, Count:1}"}',),
        ('{"latitude": "95", "longitude": "174.5"}',),
    ]
    import datetime as dt

    from chargegrid.sources import schemas

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(r[0], t) for r in rows], schemas.CHARGING_STATION)
    got = sorted((r.station_cols[:8], r.reason) for r in feeds.quarantine_station_records(raw).collect())
    assert got == sorted([
        ("not json", "bad_json"),
        (rows[1][0][:8], "unsplit_groups"),
        (rows[2][0][:8], "no_station_id"),
        (rows[2][0][:8], "no_point"),
        (rows[2][0][:8], "no_first_date"),
        (rows[2][0][:8], "no_connector_list"),
    ])


def _steps_before_shuffle(df):
    """The part of the plan that runs where the files are read."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_current_vehicles_are_sorted_after_the_shuffle(spark):
    """A compressed file holds far more rows than a task can sort in memory."""
    raw = spark.createDataFrame([], MOTOR_VEHICLE_RAW)
    read = _steps_before_shuffle(feeds.current_vehicles(feeds.vehicle_versions(raw)))
    assert "Scan" in read and "Sort" not in read and "Aggregate" not in read


def test_duplicate_report_counts_after_one_shuffle(spark):
    found = feeds.vehicle_duplicate_report(spark.createDataFrame([], MOTOR_VEHICLE_RAW))
    assert "Aggregate" not in _steps_before_shuffle(found)


def test_bucket_merge_keeps_the_rows_where_they_are(spark):
    """Rows dealt out by bucket are reduced without a second shuffle."""
    rows = refresh._keyed(spark.createDataFrame([], MOTOR_VEHICLE_RAW), "vehicles")
    dealt = rows.withColumn("bucket", bucket_of("vehicle_id", 4)).repartition("bucket")
    plan = refresh._latest("vehicles")(dealt)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
