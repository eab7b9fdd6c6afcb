"""Joining rows to facts about their keys when a few keys hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that are joined by broadcast. Any other key holds less than this part of all rows.
FREQUENT = 1000


def join_by_frequency(
    rows: DataFrame, facts: DataFrame, key: Sequence[str], copies: str, spread: Column, frequent: int = FREQUENT
) -> DataFrame:
    """Left join of ``rows`` with ``facts``, which has one row per ``key`` and, in ``copies``, how many rows share it.

    The ``frequent`` most common keys are broadcast. Their rows then pass the shuffle of the others dealt by ``spread``, a
    value that differs between them, so no task receives all rows of a common key. Keys without a null are expected.
    Returns the columns of ``rows`` and those of ``facts`` but ``key`` and ``copies``.
    """
    values = [name for name in facts.columns if name not in (*key, copies)]
    record = F.struct(*values)
    common = facts.orderBy(F.desc(copies)).limit(frequent).select(*key, record.alias("_common"))
    marked = rows.join(F.broadcast(common), [*key], "left")
    marked = marked.withColumn("_dealt", F.when(F.col("_common").isNotNull(), F.xxhash64(spread)).otherwise(F.lit(0)))
    # Always 0, but not a constant: Spark would drop a constant from the join, and gather each key's rows again.
    zero = F.least(F.col(copies), F.lit(0)).cast("long")
    others = facts.select(*key, record.alias("_other"), zero.alias("_dealt"))
    joined = marked.join(others, [*key, "_dealt"], "left").withColumn("_found", F.coalesce("_common", "_other"))
    return joined.select(*rows.columns, *[F.col(f"_found.{name}").alias(name) for name in values])
