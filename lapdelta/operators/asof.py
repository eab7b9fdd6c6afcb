"""General backward as-of join for keys that are not on a regular grid.

Both sides are stacked by column name with a side marker, ordered per ``by`` key by
the ``on`` value (right rows before left rows at equal values, so a right row at
exactly the left value matches), and the last right-hand record seen so far is
carried forward onto each left row. Carrying a whole struct keeps a null value from
being filled from an older right row. One exchange on ``by``; no inequality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    right_cols: Sequence[str],
    right_order: Sequence[str] = (),
    prefix: str = "right_",
) -> DataFrame:
    """Left rows with the right row of the same ``by`` key and the greatest ``on`` <= theirs.

    Among right rows with equal ``on``, the last by ``right_order`` wins. Left rows
    with no such right row keep nulls. Right rows with a null key or ``on`` are dropped.
    Result columns: all left columns plus ``prefix + c`` for every ``c`` in ``right_cols``.
    """
    by = list(by)
    right_order = list(right_order)
    r = right.where(F.col(on).isNotNull())
    for c in by:
        r = r.where(F.col(c).isNotNull())
    rec = F.struct(*[F.col(c).alias(c) for c in right_cols])
    r = r.select(
        *by,
        F.col(on).alias("_on"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_ro{i}") for i, c in enumerate(right_order)],
        rec.alias("_rec"),
        F.lit(None).cast(left.select(F.struct(*left.columns)).schema[0].dataType).alias("_left"),
    )
    lft = left.select(
        *[F.col(c) for c in by],
        F.col(on).alias("_on"),
        F.lit(1).alias("_side"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"_ro{i}") for i, c in enumerate(right_order)],
        F.lit(None).cast(r.schema["_rec"].dataType).alias("_rec"),
        F.struct(*left.columns).alias("_left"),
    )
    w = (
        Window.partitionBy(*by)
        .orderBy(F.col("_on").asc_nulls_first(), "_side", *[f"_ro{i}" for i in range(len(right_order))])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = r.unionByName(lft).withColumn("_match", F.last("_rec", ignorenulls=True).over(w))
    return stacked.where(F.col("_side") == 1).select(
        "_left.*", *[F.col(f"_match.{c}").alias(prefix + c) for c in right_cols]
    )
