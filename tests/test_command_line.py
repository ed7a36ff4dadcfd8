"""Options of the command line."""

import argparse
from decimal import Decimal

import pytest

from chargegrid.__main__ import assumption, main, published_queries


def test_assumptions_are_read_and_checked():
    assert assumption("monthly_distance_km=950.5") == ("monthly_distance_km", Decimal("950.5"))
    for bad in ("monthly_distance_km", "monthly_distance_km=far", "monthly_distance_km=NaN", "colour=1"):
        with pytest.raises(argparse.ArgumentTypeError):
            assumption(bad)


def test_assumptions_only_where_a_query_takes_them():
    assert "rebuild_with_assumptions" in published_queries()
    with pytest.raises(SystemExit):
        main(["monthly_supply", "/nowhere", "--assume", "monthly_distance_km=950"])
