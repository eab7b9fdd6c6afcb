"""Session-partitioned tables that are replaced one session at a time, all at once for a reader.

A write never touches files that a reader may have open. It puts its sessions into a new
version folder, then writes a list that names the version of every session of the table, and last
creates one empty file that makes this list the current one. A reader sees either all sessions
of a write or none of them, and a write that stops midway changes nothing.

A table's folder holds ``rows/_version=<version>/<session folders>``, ``sessions/<version>`` (the lists) and
``current/<version>`` (the empty files; the greatest counts). Replaced versions stay for readers that still use them;
they can be removed when no reader does. A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapdelta.sources.workspace import file_system, stash

VERSION = "_version"


def _current_version(spark: SparkSession, path: str) -> str | None:
    """The version whose list of sessions counts; none before the first write has finished."""
    folder, files = file_system(spark, f"{path}/current")
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return max(names, default=None)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether any write to the table at ``path`` has finished."""
    return _current_version(spark, path) is not None


def session_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct sessions of ``rows``, written once and read through a filter.

    Spark skips the partitions of a table that a join with these keys cannot reach only when
    the keys come through a filter, which is why there is one that all of them pass.
    """
    keys = rows.select(*columns).distinct().withColumn("_wanted", F.lit(1))
    return stash(keys, "session-keys").where("_wanted = 1").select(*columns)


def write_sessions(
    df: DataFrame,
    path: str,
    session_cols: Sequence[str],
    sort_cols: Sequence[str | Column] = (),
    replaced: DataFrame | None = None,
    inner_cols: Sequence[str] = (),
    file_format: str = "parquet",
    all_listed: bool = False,
    clustered: bool = False,
) -> None:
    """Replace the sessions of ``df`` in the table at ``path``; other sessions stay as they are.

    ``replaced`` lists more sessions to replace: one without rows in ``df`` is empty afterwards. Rows are
    clustered by session and sorted within it, giving one ordered file per session, or one per
    ``inner_cols`` within a session. ``df`` may read the table that it is written to.

    With ``all_listed``, ``replaced`` names every session of ``df``, so the new files aren't searched for more.
    With ``clustered``, the rows of each session already lie together in a few partitions. They are written from
    there, unsorted and perhaps to more than one file per session.

    Opening a file costs far more than the few rows that a session has in most tables. The number of partitions is
    therefore given: Spark would merge small ones, and a single task would open the files of all sessions.
    """
    spark = df.sparkSession
    before = _current_version(spark, path)
    version = f"{int(before.split('-')[0]) + 1 if before else 0:012d}-{uuid.uuid4().hex[:12]}"
    folders = [*session_cols, *inner_cols]
    rows = df
    if not clustered:
        parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        rows = df.repartition(parts, *folders).sortWithinPartitions(*folders, *sort_cols)
    written = f"{path}/rows/{VERSION}={version}"
    # Tasks move their own files into place. No reader looks there before the switch below.
    writer = rows.write.format(file_format).option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.option("header", True).partitionBy(*folders).save(written)

    if all_listed:
        sessions = replaced.select(*session_cols)
    else:
        sessions = spark.read.format(file_format).schema(df.schema).load(written).select(*session_cols)
        if replaced is not None:
            sessions = sessions.union(replaced.select(*session_cols))
    sessions = sessions.distinct().withColumn(VERSION, F.lit(version))
    if before:
        earlier = spark.read.parquet(f"{path}/sessions/{before}")
        sessions = sessions.unionByName(earlier.join(sessions, [*session_cols], "left_anti"))
    about = {"schema": df.schema.json(), "format": file_format}
    sessions = sessions.withColumn(VERSION, F.col(VERSION).alias(VERSION, metadata=about))
    sessions.coalesce(1).write.parquet(f"{path}/sessions/{version}")
    switch, files = file_system(spark, f"{path}/current/{version}")
    files.createNewFile(switch)


def read_sessions(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """The current rows of the table at ``path``, typed as they were written.

    Session columns come from the folder names and keep their types, so a round written as ``01`` stays
    that text. A table that was never written needs a ``schema`` and is empty.
    """
    version = _current_version(spark, path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {path}")
        nothing = spark.range(1).where(F.lit(False))
        return nothing.select(*[F.lit(None).cast(schema[c].dataType).alias(c) for c in columns or schema.fieldNames()])
    sessions = spark.read.parquet(f"{path}/sessions/{version}")
    about = sessions.schema[VERSION].metadata
    schema = T.StructType.fromJson(json.loads(about["schema"]))
    versions = sorted(row[VERSION] for row in sessions.select(VERSION).distinct().collect())
    reader = spark.read.format(about["format"]).option("header", True).option("basePath", f"{path}/rows")
    typed = reader.schema(T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())]))
    rows = typed.load([f"{path}/rows/{VERSION}={one}" for one in versions or [version]])
    if len(versions) > 1:  # else nothing has been replaced
        rows = rows.join(sessions.where(F.col(VERSION).isin(versions)), sessions.columns, "left_semi")
    return rows.select(*(columns or schema.fieldNames()))
