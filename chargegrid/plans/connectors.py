"""Connector groups: explode the packed connector list into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.functions import clean, day_first_date, lenient_integer
from chargegrid.functions.text import _col

CONNECTOR_COLUMNS = [
    "connector_config_id",
    "station_id",
    "first_operational_month",
    "connector_group_number",
    "connector_raw",
    "current_type",
    "power_kw",
    "connector_type",
    "connector_status",
    "connector_count",
]

# Exact text between two packed groups; split takes a regex, so it is escaped.
GROUP_SEPARATOR = r"\},\{"

# Connector statuses that carry a one-hot flag, with the flag names.
STATUS_FLAGS = [
    ("OPERATIVE", "active_connector"),
    ("INOPERATIVE", "negative_connector"),
    ("UNKNOWN", "unknown_status"),
]

# Fields of a group that must be readable, in their order in the group.
GROUP_FIELDS = ["current_type", "power_kw", "connector_type", "connector_status", "connector_count"]


def _part(n: int):
    return F.split_part(F.col("connector_raw"), F.lit(","), F.lit(n))


def connector_power(part, scale: int = 0):
    """Power text such as ``7.4 kW`` read as a number rounded half up to
    ``scale`` places: ``bigint`` for scale 0, else ``decimal(10, scale)``."""
    text = F.replace(F.lower(F.trim(_col(part))), F.lit("kw"), F.lit(""))
    if scale == 0:
        return lenient_integer(text)
    return text.try_cast(f"decimal(38,{scale})").try_cast(f"decimal(10,{scale})")


def explode_connector_groups(
    stations: DataFrame, power_scale: int = 0, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One typed row per packed connector group of each staged station row.

    The list is split on the exact text ``},{`` (so ``}, {`` is not a split),
    groups are numbered from 1 and their five comma-separated fields typed.
    ``keep`` names extra station columns to carry along.
    """
    base = stations.where(F.col("connector_list_raw").isNotNull()).select(
        "station_id",
        "first_operational_month",
        *keep,
        F.posexplode(F.split("connector_list_raw", GROUP_SEPARATOR)).alias("pos", "element"),
    )
    raw = F.btrim(F.trim(F.col("element")), F.lit("{}"))
    groups = base.withColumns(
        {"connector_group_number": (F.col("pos") + 1).cast("int"), "connector_raw": raw}
    )
    status = F.upper(
        clean(F.replace(F.lower(_part(4)), F.lit("status:"), F.lit("")))
    )
    count_text = F.replace(F.lower(F.trim(_part(5))), F.lit("count:"), F.lit(""))
    typed = groups.withColumns(
        {
            "connector_config_id": F.concat(
                F.col("station_id").cast("string"), F.lit("-"), F.col("connector_group_number").cast("string")
            ),
            "current_type": clean(_part(1)),
            "power_kw": connector_power(_part(2), power_scale),
            "connector_type": clean(_part(3)),
            "connector_status": status,
            "connector_count": lenient_integer(count_text),
        }
    )
    return typed.select(*CONNECTOR_COLUMNS, *keep)


def connector_status_flags(connectors: DataFrame) -> DataFrame:
    """One-hot status flags (1 or 0) for operative, inoperative and unknown."""
    flags = [
        F.when(F.col("connector_status") == F.lit(s), F.lit(1)).otherwise(F.lit(0)).alias(name)
        for s, name in STATUS_FLAGS
    ]
    return connectors.select("connector_config_id", "first_operational_month", *flags)


def unparsed_connector_groups(connectors: DataFrame) -> DataFrame:
    """Groups whose packed text did not yield all five fields, naming the
    missing ones in field order."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in GROUP_FIELDS]),
        lambda v: v.isNotNull(),
    )
    any_null = None
    for c in GROUP_FIELDS:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return connectors.where(any_null).select(
        "connector_config_id", "station_id", "connector_raw", missing.alias("missing_fields")
    )


# Pattern of one operative group inside the packed list (case-sensitive).
OPERATIVE_GROUP_PATTERN = r"\{[^}]*Status: Operative[^}]*\}"
# First number inside a group: its power.
FIRST_NUMBER_PATTERN = r"[0-9]+\.?[0-9]*"

_STRICT_FIELDS = [
    ("OBJECTID", "station_id", "int"),
    ("NAME", "station_name", "string"),
    ("ADDRESS", "station_address", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("OPERATOR", "operator", "string"),
    ("OWNER", "owner", "string"),
    ("carParkCount", "car_park_count", "int"),
    ("connectorsList", "connectors", "string"),
    ("currentType", "current_type", "string"),
    ("dateFirstOperational", "first_operational_date", "date"),
    ("hasCarparkCost", "has_carpark_cost", "boolean"),
    ("hasChargingCost", "has_charging_cost", "boolean"),
    ("hasTouristAttraction", "has_tourist_attraction", "boolean"),
    ("is24Hours", "is_24_hours", "boolean"),
    ("maxTimeLimit", "max_time_limit", "string"),
    ("numberOfConnectors", "connector_count", "int"),
    ("GlobalID", "global_id", "string"),
]


def operative_station_summary(raw: DataFrame) -> DataFrame:
    """Per station, the mean power (one decimal place) and the number of
    operative connector groups in its latest feed record.

    Text is neither trimmed nor repaired; a value that does not parse as its
    type is NULL.  Stations without an operative group are left out.  Records
    without a readable id count as one station for each distinct text.
    """
    from chargegrid.sources.schemas import STATION_JSON

    rec = raw.select("loaded_at", "station_cols", F.from_json("station_cols", STATION_JSON).alias("j"))
    cols = []
    for key, name, typ in _STRICT_FIELDS:
        src = F.col(f"j.{key}")
        if typ == "date":
            cols.append(day_first_date(src).alias(name))
        elif typ == "string":
            cols.append(src.alias(name))
        elif typ == "int":
            cols.append(lenient_integer(src, "int").alias(name))
        else:
            cols.append(src.try_cast(typ).alias(name))
    typed = rec.select("loaded_at", "station_cols", F.struct(*cols).alias("s"))
    unread = F.when(F.col("s.station_id").isNull(), F.col("station_cols"))
    latest = (
        typed.groupBy(F.col("s.station_id").alias("id"), unread.alias("unread"))
        .agg(F.max_by("s", F.struct("loaded_at", "station_cols")).alias("s"))
        .select("s.*")
    )
    groups = F.regexp_extract_all("connectors", F.lit(OPERATIVE_GROUP_PATTERN), F.lit(0))
    kw = F.transform(groups, lambda g: F.regexp_substr(g, F.lit(FIRST_NUMBER_PATTERN)).try_cast("decimal(38,0)"))
    known = F.filter(kw, lambda x: x.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x).try_cast("decimal(38,0)"))
    mean = F.round(F.try_divide(total.try_cast("decimal(28,0)"), F.size(known)), 1)
    return latest.where(F.size(groups) > 0).select(
        *[n for _, n, _ in _STRICT_FIELDS],
        mean.alias("avg_kw_for_operative"),
        F.size(groups).cast("bigint").alias("operative_connector_count"),
    )


def operative_summary_checks(summary: DataFrame) -> DataFrame:
    """Failures of the two checks declared on the operative summary."""
    ids = summary.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    missing = F.coalesce(F.sum(F.when(F.col("station_id").isNull(), F.col("n"))), F.lit(0))
    repeated = F.count_if(F.col("station_id").isNotNull() & (F.col("n") > 1))
    found = ids.agg(
        F.array(
            F.struct(F.lit("not_null").alias("rule"), missing.alias("failures")),
            F.struct(F.lit("unique").alias("rule"), repeated.alias("failures")),
        ).alias("checks")
    ).select(F.explode("checks").alias("c"))
    return found.select(
        F.lit("operative_station_summary").alias("model"), F.lit("station_id").alias("column_name"), "c.rule", "c.failures"
    )
