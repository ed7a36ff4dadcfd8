"""Station-to-region assignment and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.operators.spatial import covering_pairs
from chargegrid.operators.topology import shape_relations

REGION_FIELDS = ["tla_code", "tla_name", "tla_name_ascii", "tla_name_key", "boundary_year"]

ASSIGNMENT_COLUMNS = [
    "station_id",
    "station_global_id",
    "point_lon",
    "point_lat",
    *REGION_FIELDS,
    "mapping_status",
]


def assign_station_regions(
    stations: DataFrame, boundaries: DataFrame, band_deg: float | None = None
) -> DataFrame:
    """One row per (station row, covering valid boundary row); a station with
    no point or no covering boundary keeps one row with NULL region columns.

    ``stations`` are staged stations; ``boundaries`` come from
    ``parse_region_boundaries`` (they carry the parsed shapes).  A boundary
    covers a point inside an outer ring and not strictly inside a hole,
    borders included.  ``mapping_status`` is MATCHED when the covering
    boundary has a code.
    """
    valid = boundaries.where(F.col("is_valid_tla_geography"))
    shapes = valid.select("boundary_id", "polygons").dropDuplicates(["boundary_id"])
    covered = covering_pairs(
        stations, "point_lon", "point_lat", shapes, "boundary_id", "polygons", band_deg
    )
    matches = covered.join(valid.select("boundary_id", *REGION_FIELDS), "boundary_id").drop(
        "boundary_id"
    )
    base = stations.select("station_id", "station_global_id", "point_lon", "point_lat")
    # Stations without a point match nothing; they stay out of the join, where
    # they would all share one key.
    located = F.col("point_lon").isNotNull() & F.col("point_lat").isNotNull()
    joined = base.where(located).join(matches, ["point_lon", "point_lat"], "left")
    joined = joined.unionByName(base.where(~located), allowMissingColumns=True)
    status = F.when(F.col("tla_code").isNotNull(), F.lit("MATCHED")).otherwise(
        F.lit("UNMATCHED")
    )
    return joined.withColumn("mapping_status", status).select(*ASSIGNMENT_COLUMNS)


def matched_stations(assignments: DataFrame) -> DataFrame:
    """Assignment rows whose station fell inside a region with a code."""
    return assignments.where(F.col("mapping_status") == "MATCHED")


def duplicate_region_matches(assignments: DataFrame) -> DataFrame:
    """Stations covered by two or more boundary rows (each match repeats the
    station's supply), with the distinct region keys involved."""
    named = assignments.where(
        F.col("tla_name").isNotNull() & F.col("station_id").isNotNull()
    )
    return (
        named.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.sort_array(F.collect_set("tla_name_key")).alias("region_keys"),
            F.min(F.struct("point_lon", "point_lat")).alias("pt"),
        )
        .where(F.col("match_count") >= 2)
        .select(
            "station_id",
            F.col("pt.point_lon").alias("point_lon"),
            F.col("pt.point_lat").alias("point_lat"),
            "match_count",
            "region_keys",
        )
    )


def region_boundary_topology(boundaries: DataFrame) -> DataFrame:
    """Faults of the boundaries that stations are assigned by: regions that
    overlap (a station there counts twice), regions that border each other and
    regions whose outline crosses itself.

    ``boundaries`` come from ``parse_region_boundaries``; all valid boundaries of
    one key, of several years for instance, belong to one region.
    """
    valid = boundaries.where("is_valid_tla_geography")
    return shape_relations(valid, "tla_name_key", "polygons")
