"""Assumptions and build options.

The demand model takes six scalar assumptions; each is stored with the exact
decimal precision the published columns use, so that the values fold into
literals of the right type inside Spark plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Decimal types of the six assumptions, in their published order.
ASSUMPTION_TYPES = {
    "bev_battery_capacity_kwh": "decimal(10,2)",
    "phev_capacity_factor": "decimal(10,4)",
    "monthly_distance_km": "decimal(10,2)",
    "range_per_charge_km": "decimal(10,2)",
    "charging_efficiency": "decimal(10,4)",
    "public_charging_share": "decimal(10,4)",
}

_SCALES = {"decimal(10,2)": Decimal("0.01"), "decimal(10,4)": Decimal("0.0001")}


@dataclass(frozen=True)
class Assumptions:
    """Demand-model assumptions; the defaults are the model's baseline."""

    bev_battery_capacity_kwh: Decimal = Decimal("61.3")
    phev_capacity_factor: Decimal = Decimal("0.5")
    monthly_distance_km: Decimal = Decimal("800")
    range_per_charge_km: Decimal = Decimal("400")
    charging_efficiency: Decimal = Decimal("0.90")
    public_charging_share: Decimal = Decimal("1.0")

    def quantized(self) -> "Assumptions":
        """The same values rounded half up to their column scales."""
        vals = {}
        for name, typ in ASSUMPTION_TYPES.items():
            vals[name] = Decimal(str(getattr(self, name))).quantize(
                _SCALES[typ], rounding="ROUND_HALF_UP"
            )
        return Assumptions(**vals)


DEFAULT_ASSUMPTIONS = Assumptions()


@dataclass(frozen=True)
class SupplyOptions:
    """Options of the monthly supply model.

    ``region_column``   assignment column that names the region
                        (``tla_name`` display name, or ``tla_name_key``).
    ``weight_by_count`` count every connector of a group (its Count field)
                        instead of one per group.
    ``power_scale``     decimal places kept when reading connector power.
    ``hours_per_day``   charging hours per day in the theoretical output.
    """

    region_column: str = "tla_name"
    weight_by_count: bool = False
    power_scale: int = 0
    hours_per_day: int = 8


@dataclass(frozen=True)
class Calendar:
    """Supply calendar bounds (first days of months, inclusive)."""

    start: dt.date = dt.date(2015, 10, 1)
    end: dt.date = dt.date(2023, 11, 1)


DEFAULT_CALENDAR = Calendar()

# Longitude repair applied while staging stations: (station id, bad, good).
LONGITUDE_REPAIR = (160478, Decimal("76.088402"), Decimal("176.088402"))

# Most months the demand period may span.
DEMAND_MONTH_CAP = 240
