"""The whole chain on the hand-made fixture, against worked-out values."""

import datetime as dt
from decimal import Decimal

import pytest

from chargegrid.config import SupplyOptions
from chargegrid.operators.timeseries import month_spine
from chargegrid.config import DEFAULT_CALENDAR
from chargegrid.plans import connectors, demand, marts, rate, regions, staging, supply
from chargegrid.plans.vehicles import select_evs
from tests.fixture import raw_feeds


@pytest.fixture(scope="module")
def models(spark):
    f = raw_feeds(spark)
    st = staging.stage_charging_stations(f.stations)
    veh = staging.stage_vehicle_register(f.vehicles)
    bnd = staging.parse_region_boundaries(f.boundaries)
    groups = connectors.explode_connector_groups(st)
    asg = regions.assign_station_regions(st, bnd)
    sup = supply.monthly_supply(groups, st, asg)
    dem = demand.monthly_demand(veh, st)
    rt = rate.supply_demand_rate(staging.stage_region_boundaries(f.boundaries), dem, sup)
    return dict(stations=st, vehicles=veh, boundaries=bnd, groups=groups, assignments=asg,
                supply=sup, demand=dem, rate=rt, feeds=f)


def test_row_counts(models, spark):
    assert models["stations"].count() == 5
    assert models["vehicles"].count() == 7
    assert models["groups"].count() == 6
    assert models["assignments"].count() == 5
    assert select_evs(models["vehicles"]).count() == 6
    assert models["supply"].count() == 183
    assert models["demand"].count() == 9
    assert models["rate"].count() == 12


def test_region_assignment(models):
    got = {r.station_id: r.tla_code for r in models["assignments"].collect()}
    assert got == {1: "001", 2: "001", 160478: "002", 4: None, 5: "003"}


def test_boundary_validity(models):
    got = {r.tla_code: r.is_valid_tla_geography for r in models["boundaries"].collect()}
    assert got == {"001": True, "002": True, "003": True, "004": False}


def test_supply_values(models):
    rows = {
        (r.tla_name, r.month_date): (r.station_count, r.active_connector_count, r.monthly_theoretical_output_kwh)
        for r in models["supply"].collect()
    }
    d = dt.date
    assert rows[("Alpha District", d(2020, 1, 1))] == (1, 2, Decimal("14136.00"))
    assert rows[("Alpha District", d(2020, 2, 1))] == (2, 2, Decimal("13224.00"))
    assert rows[("Ōmega City", d(2020, 3, 1))] == (1, 1, Decimal("12400.00"))
    assert rows[("Gamma Islands", d(2020, 3, 1))] == (1, 1, Decimal("5456.00"))
    assert rows[("UNMATCHED", d(2020, 3, 1))] == (1, 0, Decimal("0.00"))
    assert ("Gamma Islands", d(2020, 2, 1)) not in rows
    assert rows[("Alpha District", d(2023, 11, 1))][0] == 2


def test_demand_values(models):
    rows = {
        (r.tla_name, r.month_date): (r.new_bev_count, r.new_phev_count, r.cumulative_bev_count,
                                     r.cumulative_phev_count, r.estimated_ev_demand_kwh)
        for r in models["demand"].collect()
    }
    d = dt.date
    assert rows[("ALPHA DISTRICT", d(2020, 1, 1))] == (0, 0, 1, 0, Decimal("136.22"))
    assert rows[("ALPHA DISTRICT", d(2020, 2, 1))] == (0, 1, 1, 1, Decimal("204.33"))
    assert rows[("OMEGA CITY", d(2020, 1, 1))] == (1, 0, 1, 0, Decimal("136.22"))
    assert rows[("NOWHERE", d(2020, 2, 1))] == (0, 0, 0, 0, Decimal("0.00"))
    assert rows[("NOWHERE", d(2020, 3, 1))] == (1, 0, 1, 0, Decimal("136.22"))


def test_rate_values(models):
    rows = {(r.tla_name, r.month_date): r for r in models["rate"].collect()}
    d = dt.date
    a = rows[("ALPHA DISTRICT", d(2020, 1, 1))]
    assert a.supply_demand_gap_kwh == Decimal("13999.78")
    assert a.connector_output_to_ev_input_rate == Decimal("103.773308")
    assert a.rate_sk == "ec73863c48d69cd13d4e14be0ea3c87a"
    assert rows[("ALPHA DISTRICT", d(2020, 2, 1))].connector_output_to_ev_input_rate == Decimal("64.718837")
    assert rows[("ALPHA DISTRICT", d(2020, 3, 1))].connector_output_to_ev_input_rate == Decimal("69.182205")
    assert rows[("OMEGA CITY", d(2020, 2, 1))].connector_output_to_ev_input_rate == Decimal("0.000000")
    assert rows[("GAMMA ISLANDS", d(2020, 3, 1))].connector_output_to_ev_input_rate is None
    assert rows[("BROKEN DISTRICT", d(2020, 1, 1))].monthly_theoretical_output_kwh == Decimal("0.00")


def test_ascii_key_option_gives_macron_region_its_supply(models, spark):
    m = models
    sup = supply.monthly_supply(m["groups"], m["stations"], m["assignments"], SupplyOptions(region_column="tla_name_key"))
    rt = rate.supply_demand_rate(staging.stage_region_boundaries(m["feeds"].boundaries), m["demand"], sup)
    rows = {(r.tla_name, r.month_date): r.connector_output_to_ev_input_rate for r in rt.collect()}
    assert rows[("OMEGA CITY", dt.date(2020, 2, 1))] == Decimal("85.156365")
    assert rows[("OMEGA CITY", dt.date(2020, 3, 1))] == Decimal("91.029217")


def test_connector_key_and_operative_summary(models):
    dim = marts.dim_connector(models["groups"], models["assignments"])
    keys = {r.connector_config_id: r.connector_key for r in dim.collect()}
    assert keys["1-1"] == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    summary = connectors.operative_station_summary(models["feeds"].stations)
    got = {r.station_id: (r.avg_kw_for_operative, r.operative_connector_count) for r in summary.collect()}
    assert got == {1: (Decimal("28.5"), 2), 160478: (Decimal("50.0"), 1), 5: (Decimal("22.0"), 1)}


def test_fact_order_and_calendar(models, spark):
    spine = month_spine(spark, DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end)
    assert spine.count() == 98
    fact = marts.fct_mismatch(models["rate"], staging.stage_region_boundaries(models["feeds"].boundaries), spine)
    rows = fact.collect()
    assert len(rows) == 12
    ratios = [r.connector_output_to_ev_input_rate for r in rows]
    known = [x for x in ratios if x is not None]
    assert known == sorted(known, reverse=True)
    assert ratios[len(known):] == [None] * (len(ratios) - len(known))
