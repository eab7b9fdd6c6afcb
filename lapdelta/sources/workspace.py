"""The shared folder jobs write intermediate and output tables to.

This is the folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
directory), which every executor can reach. Where neither is set, it is a folder in the
session's warehouse, which executors share too.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders made so far by the job that ``settle`` is running, if any.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def file_system(spark: SparkSession, path: str) -> tuple:
    """``path`` and its file system, as the cluster sees them."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def stash(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder under the work root and read it back.

    This cuts the lineage the way a checkpoint does, but computes the rows once (an
    unpersisted checkpoint computes them twice) and keeps them columnar, so later reads
    prune columns and push filters down.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle(spark: SparkSession, job: Callable[[], DataFrame], label: str) -> DataFrame:
    """Write the result of ``job`` like ``stash``, then delete the work folders that ``job`` made on the way.

    Nothing reads them any more once the result is written. Calls can be nested: the result of an inner one is a
    work folder of the outer one. If the job fails, its folders stay.
    """
    made: list[str] = []
    outer = _made.set(made)
    try:
        result = job()
    finally:
        _made.reset(outer)
    settled = stash(result, label)
    for path in made:
        folder, files = file_system(spark, path)
        files.delete(folder, True)
    return settled
