"""Dealing rows by key over as many tasks as their number asks for."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def deal_rows(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` with all rows of a key in one partition, and about ``ROWS_PER_TASK`` of its ``rows`` in each.

    A window or merge join on ``keys`` keeps these partitions. A task that sorts them needs the same memory
    however large the table is, while Spark's fixed number of partitions would make it grow with the table.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))
    return df.repartition(parts, *keys)
