"""Explicit schemas of the raw feeds.  Feeds are read with these, never inferred."""

from pyspark.sql import types as T

MOTOR_VEHICLE_RAW = T.StructType(
    [
        T.StructField("objectid", T.StringType()),
        T.StructField("tla", T.StringType()),
        T.StructField("motive_power", T.StringType()),
        T.StructField("first_nz_registration_year", T.StringType()),
        T.StructField("first_nz_registration_month", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("vehicle_usage", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CHARGING_STATION = T.StructType(
    [
        T.StructField("station_cols", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TLA_BOUNDARIES_RAW = T.StructType(
    [
        T.StructField("tla_code", T.StringType()),
        T.StructField("tla_name", T.StringType()),
        T.StructField("tla_name_ascii", T.StringType()),
        T.StructField("boundary_year", T.StringType()),
        T.StructField("boundary_wkt", T.StringType()),
    ]
)

DEMAND_ASSUMPTIONS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("scenario_name", T.StringType()),
        T.StructField("bev_battery_capacity_kwh", T.DecimalType(10, 2)),
        T.StructField("phev_capacity_factor", T.DecimalType(10, 4)),
        T.StructField("monthly_distance_km", T.DecimalType(10, 2)),
        T.StructField("range_per_charge_km", T.DecimalType(10, 2)),
        T.StructField("charging_efficiency", T.DecimalType(10, 4)),
        T.StructField("public_charging_share", T.DecimalType(10, 4)),
    ]
)

# Keys of one station JSON record (case-sensitive), all read as text so that
# numbers written as text and dirty values survive until the lenient casts.
STATION_JSON_KEYS = [
    "OBJECTID",
    "latitude",
    "longitude",
    "dateFirstOperational",
    "NAME",
    "OPERATOR",
    "OWNER",
    "ADDRESS",
    "is24Hours",
    "carParkCount",
    "hasCarparkCost",
    "maxTimeLimit",
    "hasTouristAttraction",
    "hasChargingCost",
    "GlobalID",
    "numberOfConnectors",
    "connectorsList",
    "currentType",
]

STATION_JSON = T.StructType([T.StructField(k, T.StringType()) for k in STATION_JSON_KEYS])
