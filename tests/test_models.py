"""Models and sketches: held-out accuracy, error bounds and fit checks."""

import hashlib
import math
import os

import numpy as np
from pyspark.sql import functions as F

from chargegrid import jobs
from chargegrid.plans import connectors as conn
from chargegrid.plans import models
from chargegrid.sources.publish import latest_version


def test_status_imputation_beats_majority_on_held_out_groups(spark, data_root):
    b = jobs.Build(spark, os.path.join(data_root, "sf0.01"))
    st = b.current_stations()
    result = models.connector_status_imputation(conn.explode_connector_groups(st), st, b.current_assignments())
    acc = result.accuracy.first()
    assert acc.held_out_count > 0 and acc.correct_count == round(acc.accuracy * acc.held_out_count)
    assert acc.accuracy >= acc.majority_accuracy
    rows = result.predictions.collect()
    assert all(0.0 <= r.probability_operative <= 1.0 for r in rows)
    assert all((r.probability_operative >= 0.5) == (r.predicted_status == "OPERATIVE") for r in rows)


def test_motive_power_imputation_beats_majority(spark, data_root):
    b = jobs.Build(spark, os.path.join(data_root, "sf0.01"))
    cur = b.current_vehicles()
    result = models.motive_power_imputation(cur)
    acc = result.accuracy.first()
    assert acc.accuracy >= acc.majority_accuracy
    labels = {r[0] for r in cur.where("motive_power is not null").select("motive_power").distinct().collect()}
    preds = result.predictions.collect()
    missing = cur.where("motive_power is null").count()
    assert len(preds) == missing
    assert all(p.predicted_motive_power in labels and 0.0 <= p.confidence <= 1.0 for p in preds)


def test_approx_distinct_vehicles_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.load_month: (r.row_count, r.approx_vehicles)
           for r in jobs.approx_distinct_vehicles_by_load_month(spark, d).collect()}
    v = jobs.Build(spark, d).vehicles_with_load()
    exact = v.groupBy(F.trunc("loaded_at", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("vehicle_id").alias("ids")
    ).collect()
    for r in exact:
        rows, approx = got[r.m]
        assert rows == r.rows
        assert abs(approx - r.ids) <= 0.05 * r.ids


def test_kmeans_assigns_each_station_to_its_nearest_centre(spark, data_root):
    rows = jobs.station_clusters_kmeans(spark, os.path.join(data_root, "sf0.01")).collect()
    centres = {r.cluster_id: (r.centroid_lon, r.centroid_lat) for r in rows}
    st = {r.station_id: (float(r.point_lon), float(r.point_lat))
          for r in jobs.upsert_station_feed(spark, os.path.join(data_root, "sf0.01")).where("point_lon is not null").collect()}
    for r in rows:
        x, y = st[r.station_id]
        d = {k: (x - c[0]) ** 2 + (y - c[1]) ** 2 for k, c in centres.items()}
        assert math.isclose(d[r.cluster_id], min(d.values()), rel_tol=1e-9, abs_tol=1e-12)


def test_forecast_matches_least_squares(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    fc = jobs.ev_registration_forecast(spark, d).collect()
    cur = jobs.upsert_vehicle_register(spark, d).where(
        "motive_power in ('ELECTRIC', 'PLUGIN PETROL HYBRID') and district_name is not null "
        "and first_registration_month_date is not null"
    ).collect()
    last = max(r.first_registration_month_date for r in cur)
    first = min(r.first_registration_month_date for r in cur)
    assert len(fc) == 12 * len({r.district_name for r in cur})
    region = fc[0].tla_name

    def index(m):
        return (m.year - first.year) * 12 + (m.month - first.month)

    n = index(last) + 1
    y = np.zeros(n)
    for r in cur:
        if r.district_name == region:
            y[index(r.first_registration_month_date)] += 1
    b, a = np.polyfit(np.arange(n), y, 1)
    for r in fc:
        if r.tla_name == region:
            h = (r.month_date.year - last.year) * 12 + (r.month_date.month - last.month)
            assert math.isclose(r.forecast_new_evs, max(0.0, a + b * (n - 1 + h)), abs_tol=1e-9)


def test_motive_power_imputation_without_labels(spark):
    columns = "vehicle_id long, motive_power string, vehicle_make string, vehicle_model string, vehicle_type string, vehicle_usage string, first_registration_month_date date"
    rows = spark.createDataFrame([(1, None, "A", "B", "C", "D", None), (10, "PETROL", "A", "B", "C", "D", None)], columns)
    result = models.motive_power_imputation(rows)
    assert result.predictions.count() == 0
    assert tuple(result.accuracy.first()) == (0, 1, None, None, None, None)


def test_status_imputation_with_few_training_groups(spark):
    """All training groups fall into the part that chooses the strength."""
    digit = {d: [str(i) + "-1" for i in range(400) if hashlib.md5(f"{i}-1".encode()).hexdigest()[0] == d] for d in "05"}
    rows = [(c, int(c[:-2]), s) for c, s in [*zip(digit["5"], ["OPERATIVE", "INOPERATIVE", "OPERATIVE", "UNKNOWN"]), (digit["0"][0], "OPERATIVE")]]
    groups = spark.createDataFrame(rows, "connector_config_id string, station_id long, connector_status string").selectExpr(
        "*", "'AC' current_type", "7 power_kw", "'T' connector_type", "1 connector_count", "date'2020-01-01' first_operational_month"
    )
    stations = groups.selectExpr("station_id", "'volt' station_operator")
    found = models.connector_status_imputation(groups, stations, groups.selectExpr("station_id", "'A' tla_name_key"))
    assert found.predictions.count() == 1
    assert found.accuracy.first().training_count == 3


def test_clusters_without_located_stations(spark):
    none = spark.createDataFrame([(1, None, None)], "station_id long, point_lon decimal(10,6), point_lat decimal(10,6)")
    assert models.station_clusters_kmeans(none).columns == ["station_id", "cluster_id", "centroid_lon", "centroid_lat"]
    assert models.station_clusters_kmeans(none).count() == 0


def test_shortfall_follows_fleet_and_power(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.charging_shortfall_forecast(spark, folder).collect()
    counts, growth = {}, {}
    for r in jobs.stream_vehicle_register(spark, folder).collect():
        bev, phev = counts.get(r.tla_name, (0, 0))
        counts[r.tla_name] = (bev + r.bev_count, phev + r.phev_count)
    for r in jobs.ev_registration_forecast(spark, folder).collect():
        growth[r.tla_name, r.month_date] = r.forecast_new_evs
    months = sorted({m for _, m in growth})
    assert len(rows) == 12 * len({r.tla_name for r in rows}) and sorted({r.month_date for r in rows}) == months
    for r in rows:
        bev, phev = counts.get(r.tla_name, (0, 0))
        fleet = bev + phev + sum(growth.get((r.tla_name, m), 0) for m in months if m <= r.month_date)
        kwh = 61.3 * 800 / 400 / 0.9 * (bev + phev / 2) / (bev + phev) if bev + phev else 0
        assert math.isclose(r.forecast_fleet, fleet, rel_tol=1e-9) and math.isclose(r.demand_kwh, fleet * kwh, rel_tol=1e-9)
        assert r.shortfall_kwh == r.demand_kwh - r.output_kwh


def test_sorted_register_files(spark, data_root, monkeypatch):
    monkeypatch.setattr(jobs, "REGISTER_FILE_ROWS", 700)
    folder = os.path.join(data_root, "sf0.001")
    files = jobs.publish_register_by_region(spark, folder).orderBy("file_number").collect()
    root = jobs._feed_root(spark, folder)
    path = latest_version(spark, root, "register_by_region")
    rows = spark.read.parquet(path).withColumn("file", F.input_file_name())
    current = jobs.upsert_vehicle_register(spark, folder)
    assert rows.drop("file").exceptAll(current).isEmpty() and rows.count() == current.count() == sum(f.row_count for f in files)
    order = ("district_name", "first_registration_month_date", "vehicle_id")
    held = {}
    for r in rows.collect():
        held.setdefault(r.file, []).append(tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order))
    assert all(x == sorted(x) for x in held.values())
    ends = sorted((x[0], x[-1], len(x)) for x in held.values())
    assert all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
    assert [f.row_count for f in files] == [n for _, _, n in ends] and {f.row_count for f in files[:-1]} == {700}
    assert [f.last_vehicle_id for f in files] == [last[2][1] for _, last, _ in ends]
