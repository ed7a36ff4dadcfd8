"""Monthly supply against the literal range join it replaces."""

import os

import pytest

from chargegrid import jobs
from chargegrid.config import SupplyOptions
from tests.compare import diff

LITERAL_SUPPLY = """
WITH base AS (
    SELECT c.station_id, c.connector_status, CAST(c.{power} AS DECIMAL(10,2)) AS power_kw,
           {weight} AS w, s.first_operational_month,
           coalesce(t.{region}, 'UNMATCHED') AS tla_name
    FROM connectors c
    LEFT JOIN stations s ON c.station_id = s.station_id
    LEFT JOIN assignments t ON c.station_id = t.station_id
)
SELECT m.month_date, b.tla_name,
       count(DISTINCT b.station_id) AS station_count,
       sum(CASE WHEN b.connector_status = 'OPERATIVE' THEN b.w ELSE 0 END) AS active_connector_count,
       CAST(sum(CASE WHEN b.connector_status = 'OPERATIVE' THEN b.power_kw * 8 * m.day_in_month * b.w ELSE 0 END)
            AS DECIMAL(24,2)) AS monthly_theoretical_output_kwh
FROM base b JOIN spine m ON b.first_operational_month <= m.month_date
GROUP BY m.month_date, b.tla_name
"""

CASES = {
    "monthly_supply": (SupplyOptions(), "tla_name", "1"),
    "monthly_supply_by_ascii_key": (SupplyOptions(region_column="tla_name_key"), "tla_name_key", "1"),
    "monthly_supply_weighted_by_count": (SupplyOptions(weight_by_count=True), "tla_name", "coalesce(c.connector_count, 1)"),
    "monthly_supply_fractional_power": (SupplyOptions(power_scale=2), "tla_name", "1"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_supply_matches_literal_range_join(spark, data_root, folder, name):
    opts, region, weight = CASES[name]
    b = jobs.Build(spark, os.path.join(data_root, folder))
    b.connectors(opts.power_scale).createOrReplaceTempView("connectors")
    b.stations().createOrReplaceTempView("stations")
    b.assignments().createOrReplaceTempView("assignments")
    b.spine().createOrReplaceTempView("spine")
    want = spark.sql(LITERAL_SUPPLY.format(power="power_kw", weight=weight, region=region)).collect()
    got = getattr(jobs, name)(spark, os.path.join(data_root, folder)).collect()
    assert len(got) == len(want)
    d = diff(got, want)
    assert not d, d
