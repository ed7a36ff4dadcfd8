"""How well public chargers cover the regions: distances on a map grid, sites
for new chargers and the load that drivers would put on each charger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.materialize import materialize
from chargegrid.operators.proximity import haversine_km, nearest_of
from chargegrid.operators.spatial import grid_points
from chargegrid.plans.connectors import explode_connector_groups

#: Map points lie a tenth of a degree apart.
PER_DEGREE = 10
HOURS_PER_DAY = 8


def operative_chargers(stations: DataFrame) -> DataFrame:
    """Current stations with a location and an operative connector group:
    ``station_id``, ``lat``, ``lon`` and the ``power_kw`` of those groups."""
    groups = explode_connector_groups(stations.where("point_lon is not null and point_lat is not null"), keep=("point_lon", "point_lat"))
    return groups.where("connector_status = 'OPERATIVE'").groupBy("station_id").agg(
        F.first("point_lat").alias("lat"), F.first("point_lon").alias("lon"), F.coalesce(F.sum("power_kw"), F.lit(0)).alias("power_kw")
    )


def charging_desert_map(boundaries: DataFrame, chargers: DataFrame) -> DataFrame:
    """Distance from each map point of each region to the nearest operative
    charger, wherever that stands.

    ``boundaries`` come from ``parse_region_boundaries``, ``chargers`` from
    ``operative_chargers``.  A point on a shared border belongs to each region.
    """
    shapes = boundaries.where(F.col("is_valid_tla_geography") & F.col("tla_name_key").isNotNull())
    named = shapes.select("boundary_id", "tla_name_key").distinct()
    covered = grid_points(shapes.dropDuplicates(["boundary_id"]), "boundary_id", "polygons", PER_DEGREE).join(named, "boundary_id")
    points = materialize(
        covered.select(
            "tla_name_key",
            *[(F.col(g).cast("decimal(6,0)") / PER_DEGREE).cast("decimal(5,1)").alias(c) for g, c in (("gx", "lon"), ("gy", "lat"))],
        ).distinct()
    )
    return nearest_of(points, chargers, "station_id", "lat", "lon").select(
        "tla_name_key", "lon", "lat", F.col("nearest_id").alias("nearest_station_id"), "distance_km"
    )


def plan_new_stations(spark: SparkSession, desert: DataFrame, sites: int = 25) -> DataFrame:
    """Sites for new chargers, each at the map point that is then farthest from
    any charger, earlier sites included.

    Distances are compared in whole metres; ties go to the south, then to the
    west.  Planning ends early when every point has a charger.
    """
    points = materialize(
        desert.groupBy("lon", "lat").agg(F.sort_array(F.collect_set("tla_name_key")).alias("region_keys"), F.min("distance_km").alias("distance_km"))
    )
    # One pass over the points for each site; only the chosen one reaches the driver.
    distance, chosen = F.col("distance_km"), []
    while len(chosen) < sites:
        far = F.round(distance, 3)
        rank = F.struct(F.coalesce(far, F.lit(float("inf"))), -F.col("lat"), -F.col("lon"))
        best = points.where(far.isNull() | (far > 0)).agg(F.max_by(F.struct("lon", "lat", "region_keys", far.alias("far")), rank).alias("b")).first()["b"]
        if best is None:
            break
        chosen.append((len(chosen) + 1, best["lon"], best["lat"], best["region_keys"], best["far"]))
        own = haversine_km(F.col("lat").cast("double"), F.col("lon").cast("double"), F.lit(float(best["lat"])), F.lit(float(best["lon"])))
        distance = F.least(distance, own)
    return spark.createDataFrame(chosen, "site_number int, lon decimal(5,1), lat decimal(5,1), region_keys array<string>, distance_km double")


def station_load_estimate(demand: DataFrame, desert: DataFrame, chargers: DataFrame) -> DataFrame:
    """Demand of the latest month on each charger if every driver used the
    nearest operative one, beside what the charger can give.

    A region's demand spreads evenly over its map points; that of regions
    without map points is left out.
    """
    month = demand.agg(F.max("month_date")).scalar()
    shares = desert.groupBy("tla_name_key", "nearest_station_id").agg(F.count(F.lit(1)).alias("n"))
    points = desert.groupBy("tla_name_key").agg(F.count(F.lit(1)).alias("total"))
    latest = demand.where(F.col("month_date") == month).select(F.col("tla_name").alias("tla_name_key"), "estimated_ev_demand_kwh")
    received = (
        shares.join(points.join(latest, "tla_name_key"), "tla_name_key")
        .groupBy(F.col("nearest_station_id").alias("station_id"))
        .agg(F.sum(F.col("estimated_ev_demand_kwh").cast("double") * F.col("n") / F.col("total")).alias("demand_kwh"))
    )
    found = chargers.withColumn("month_date", month).where("month_date is not null").join(received, "station_id", "left")
    output = (F.col("power_kw") * HOURS_PER_DAY * F.dayofmonth(F.last_day("month_date"))).cast("bigint")
    return found.select(
        "station_id", "month_date", F.coalesce("demand_kwh", F.lit(0.0)).alias("demand_kwh"), output.alias("output_kwh")
    ).withColumn("load_ratio", F.when(F.col("output_kwh") > 0, F.col("demand_kwh") / F.col("output_kwh")))
