"""A small hand-made set of raw feeds with worked-out expected results.

All names, ids and coordinates are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from chargegrid.sources import schemas
from chargegrid.sources.feeds import RawFeeds

LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

BOUNDARIES = [
    ("001", "Alpha District", "Alpha District", "2023", "POLYGON((174 -37,175 -37,175 -36,174 -36,174 -37))"),
    (
        "002",
        "Ōmega City",
        "Omega City",
        "2023",
        "POLYGON((176 -38,177 -38,177 -37,176 -37,176 -38),"
        "(176.4 -37.6,176.6 -37.6,176.6 -37.4,176.4 -37.4,176.4 -37.6))",
    ),
    (
        "003",
        "Gamma Islands",
        "Gamma Islands",
        "2023",
        "MULTIPOLYGON(((170 -45,171 -45,171 -44,170 -44,170 -45)),((172 -45,173 -45,173 -44,172 -44,172 -45)))",
    ),
    ("004", "Broken District", "Broken District", "2023", "POLYGON((bad"),
]


def station_json(sid, lon, lat, date, connectors):
    return json.dumps(
        {
            "OBJECTID": sid,
            "latitude": lat,
            "longitude": lon,
            "dateFirstOperational": date,
            "NAME": " Main St ",
            "OPERATOR": "Op A",
            "OWNER": "Owner A",
            "ADDRESS": "1 Main St",
            "is24Hours": "True",
            "carParkCount": 2,
            "hasCarparkCost": "False",
            "maxTimeLimit": "Unlimited",
            "hasTouristAttraction": "False",
            "hasChargingCost": "True",
            "GlobalID": f"g-{sid}",
            "numberOfConnectors": 3,
            "connectorsList": connectors,
            "currentType": "Mixed",
        }
    )


STATIONS = [
    (1, 174.5, -36.5, "15/01/2020",
     "{DC, 50 kW, CHAdeMO, Status: Operative, Count:2},{AC, 7.4 kW, Type 2, Status: Operative, Count:1}"),
    (2, 174.2, -36.2, "01/02/2020", "{DC, 25 kW, CCS, Status: Inoperative, Count:1}"),
    (160478, 76.088402, -37.5, "10/02/2020", "{DC, 50 kW, CCS, Status: Operative, Count:1}"),
    (4, 176.5, -37.5, "20/03/2020", "{AC, 22 kW, Type 2, Status: Unknown, Count:1}"),
    (5, 172.5, -44.5, "05/03/2020", "{AC, 22 kW, Type 2, Status: Operative, Count:4}"),
]

VEHICLES = [
    ("1", "ALPHA DISTRICT", "ELECTRIC", "2019", "6"),
    ("2", "alpha district", "plugin petrol hybrid", "2020", "2"),
    ("3", "OMEGA CITY", "ELECTRIC", "2020", "1"),
    ("4", "ALPHA DISTRICT", "PETROL", "2020", "4"),
    ("5", "", "ELECTRIC", "2020", "2"),
    ("6", "NOWHERE", "ELECTRIC", "2020", "3"),
    ("7", "ALPHA DISTRICT", "ELECTRIC", "2020", "4"),
]


def raw_feeds(spark) -> RawFeeds:
    vehicles = spark.createDataFrame(
        [(*v, "Make", "Model", "Car", "Private", LOADED) for v in VEHICLES],
        schemas.MOTOR_VEHICLE_RAW,
    )
    stations = spark.createDataFrame(
        [(station_json(*s), LOADED) for s in STATIONS], schemas.CHARGING_STATION
    )
    boundaries = spark.createDataFrame(BOUNDARIES, schemas.TLA_BOUNDARIES_RAW)
    return RawFeeds(vehicles=vehicles, stations=stations, boundaries=boundaries)
