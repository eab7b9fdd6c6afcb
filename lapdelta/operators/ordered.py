"""Numbering the distinct rows of ordered groups in one sorted pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_distinct_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    compare: Sequence[str],
    index_col: str,
) -> DataFrame:
    """Drop rows equal in all ``compare`` columns within a group and number the rest.

    Rows are ordered by ``order`` and then by the remaining ``compare`` columns, so
    repeats sit next to each other and are removed by comparing each row with the one
    before it. Numbering starts at 1 in that order. Grouping, de-duplication and
    numbering share one exchange and one sort; no group-by over all columns is needed.
    """
    group = list(group)
    tail = [c for c in compare if c not in group and c not in order]
    w = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in [*order, *tail]])
    record = F.struct(*[F.col(c) for c in compare])
    return (
        df.withColumn("_repeat", F.coalesce(record.eqNullSafe(F.lag(record).over(w)), F.lit(False)))
        .where(~F.col("_repeat"))
        .drop("_repeat")
        .withColumn(index_col, F.row_number().over(w).cast("long"))
    )
