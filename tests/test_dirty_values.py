"""Values that no feed should hold, but feeds do: they must not stop a job."""

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from chargegrid import jobs
from chargegrid.functions.casts import month_from_parts
from chargegrid.operators.proximity import nearest_neighbour
from chargegrid.plans import connectors, feeds, models, staging, supply
from chargegrid.sources.publish import read_table

LOADED = dt.datetime(2024, 1, 1)


def record(**fields) -> str:
    """A made-up station record."""
    return json.dumps({"OBJECTID": 1, "latitude": -40.0, "longitude": 175.0, "dateFirstOperational": "5/3/2020"} | fields)


def raw(spark, *records):
    return spark.createDataFrame([(r, LOADED) for r in records], "station_cols string, loaded_at timestamp")


def test_huge_years_and_months_are_null(spark):
    rows = spark.createDataFrame(
        [(999999999999999999, 1), (2020, -(1 << 63)), (2020, 13), (1, 12 * 5_000_000_000)], "y long, m long"
    )
    assert [r[0] for r in rows.select(month_from_parts("y", "m")).collect()] == [None, None, dt.date(2021, 1, 1), None]


def test_huge_power_is_summed(spark):
    feed = raw(spark, record(connectorsList="{DC, 999999999 kW, CCS, Status: Operative, Count:1}"))
    stations = staging.stage_charging_stations(feed)
    groups = connectors.explode_connector_groups(stations)
    regions = spark.createDataFrame([], "station_id long, tla_name string, tla_name_key string")
    first = supply.monthly_supply(groups, stations, regions).orderBy("month_date").first()
    assert first.month_date == dt.date(2020, 3, 1)
    assert int(first.monthly_theoretical_output_kwh) == 999999999 * 8 * 31


def test_only_single_json_objects_are_records(spark):
    bad = ["", "  ", '{"OBJECTID":2} xyz', "7", "null", "[1]", '{"OBJECTID":2', '{"OBJECTID":2},{"OBJECTID":3}']
    found = feeds.station_versions(raw(spark, *bad, record(), "{}"))
    assert found.where("json_ok").count() == 2
    reasons = feeds.quarantine_station_records(raw(spark, *bad)).collect()
    assert {r.reason for r in reasons} == {"bad_json"} and len(reasons) == len(bad)


def test_two_records_of_one_load_give_one_change(spark):
    def status(x):
        return record(connectorsList=f"{{AC, 22 kW, Type 2, Status: {x}, Count:1}}")

    rows = [(status("Operative"), LOADED)] + [(status(x), dt.datetime(2024, 2, 1)) for x in ("Inoperative", "Unknown")]
    found = feeds.connector_status_changes(spark.createDataFrame(rows, "station_cols string, loaded_at timestamp"))
    assert [r.new_status for r in found.collect()] == ["UNKNOWN"]


def test_summary_has_one_row_per_station(spark):
    one = record(connectorsList="{AC, 22 kW, Type 2, Status: Operative, Count:1}")
    found = connectors.operative_station_summary(raw(spark, one, one))
    row = found.collect()
    assert len(row) == 1 and row[0].operative_connector_count == 1
    assert row[0].first_operational_date == dt.date(2020, 3, 5)
    checks = {r.rule: r.failures for r in connectors.operative_summary_checks(found).collect()}
    assert checks == {"not_null": 0, "unique": 0}
    assert connectors.operative_summary_checks(found.limit(0)).count() == 2


def test_forecast_keeps_regions_with_old_registrations_only(spark):
    rows = [("ELECTRIC", "OLD", dt.date(2012, 1, 1)), ("ELECTRIC", "NEW", dt.date(2024, 1, 1))]
    vehicles = spark.createDataFrame(rows, "motive_power string, district_name string, first_registration_month_date date")
    found = models.ev_registration_forecast(vehicles).groupBy("tla_name").count().collect()
    assert {r.tla_name: r["count"] for r in found} == {"OLD": 12, "NEW": 12}


def test_nearest_across_the_date_line(spark):
    points = [(1, -17.0, 179.9), (2, -17.0, -179.95), (3, -17.9, 179.6), (4, 10.0, 0.0), (5, -16.0, 180.0), (6, -17.2, -179.0)]
    found = nearest_neighbour(spark.createDataFrame(points, "id long, lat double, lon double"), "id", "lat", "lon").collect()

    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    expected = {a[0]: min((km(a, b), b[0]) for b in points if b[0] != a[0])[1] for a in points}
    assert {r.id: r.nearest_id for r in found} == expected


def test_owned_tables_are_published(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name, job in (("dim_ev", jobs.dim_ev), ("dim_connector", jobs.dim_connector), ("supply_demand_rate", jobs.supply_demand_rate)):
        first, again = job(spark, folder), job(spark, folder)
        stored = read_table(spark, jobs._feed_root(spark, folder), name)
        assert stored.count() == first.count() and again.exceptAll(stored).isEmpty()
        assert jobs._feed_root(spark, folder) != jobs._feed_root(spark, data_root)
