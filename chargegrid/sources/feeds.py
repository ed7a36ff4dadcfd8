"""Readers of the raw feeds.  Each takes a path; nothing is inferred."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargegrid.sources import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_motor_vehicle_raw(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.MOTOR_VEHICLE_RAW)


def read_charging_station(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.CHARGING_STATION)


def read_tla_boundaries_raw(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TLA_BOUNDARIES_RAW)


def read_demand_assumptions(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.DEMAND_ASSUMPTIONS)


@dataclass(frozen=True)
class RawFeeds:
    """The three raw feeds of one build."""

    vehicles: DataFrame
    stations: DataFrame
    boundaries: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_feeds(spark: SparkSession, data_dir: str) -> RawFeeds:
    """Read the three raw feeds stored as ``<name>.parquet`` under ``data_dir``."""
    return RawFeeds(
        vehicles=read_motor_vehicle_raw(spark, table_path(data_dir, "motor_vehicle_raw")),
        stations=read_charging_station(spark, table_path(data_dir, "charging_station")),
        boundaries=read_tla_boundaries_raw(spark, table_path(data_dir, "tla_boundaries_raw")),
    )
