"""A local Spark session configured the way the jobs expect, for tests and local runs.

On a cluster, create the session with the cluster's own settings instead; the jobs
only need ``spark.sql.session.timeZone=UTC`` (timestamps are stored without a zone)
and, for jobs that write, ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lapdelta") -> SparkSession:
    """Build or reuse a local session with adaptive execution and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
