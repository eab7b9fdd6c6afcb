"""Declared-schema scans of the raw timing-feed tables.

Each table is one Parquet file or folder named ``<root>/<name>.parquet``. The schema is
declared, never inferred, so column pruning and filter pushdown reach the Parquet
reader and a channel absent from a file arrives as a typed null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapdelta.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one landing folder."""

    spark: SparkSession
    root: str

    def laps(self) -> DataFrame:
        return read_raw(self.spark, self.root, "lap_times")

    def telemetry(self) -> DataFrame:
        return read_raw(self.spark, self.root, "car_telemetry")

    def sessions(self) -> DataFrame:
        return read_raw(self.spark, self.root, "timing_sessions")

    def circuits(self) -> DataFrame:
        return read_raw(self.spark, self.root, "circuits")

    def corners(self) -> DataFrame:
        return read_raw(self.spark, self.root, "circuit_corners")
