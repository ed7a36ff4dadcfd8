"""Raw feed schemas, readers and table publishing."""

from chargegrid.sources.feeds import (
    read_charging_station,
    read_demand_assumptions,
    read_motor_vehicle_raw,
    read_tla_boundaries_raw,
    RawFeeds,
    read_feeds,
)

__all__ = [
    "read_charging_station",
    "read_demand_assumptions",
    "read_motor_vehicle_raw",
    "read_tla_boundaries_raw",
    "RawFeeds",
    "read_feeds",
]
