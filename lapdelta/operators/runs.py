"""Per-sample hold measures and runs of consecutive flagged samples in ordered traces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_values(df: DataFrame, group: Sequence[str], order: Sequence[str], col: str, out: str) -> DataFrame:
    """Add ``out``: the next sample's ``col`` minus this one's; null on a trace's last sample.

    Used for the time (or distance) a sample holds until the next one in order.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.lead(col).over(w) - F.col(col))


def run_ids(df: DataFrame, group: Sequence[str], order: Sequence[str], flag: Column, out: str) -> DataFrame:
    """Number maximal runs of consecutive rows where ``flag`` is true (null counts as false).

    Rows inside a run get the run's number, counted from 1 within the group in
    ``order``; other rows get null. A run starts where the flag is true and the
    previous row's flag is not.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    on = F.coalesce(flag, F.lit(False))
    started = (
        df.withColumn("_on", on)
        .withColumn("_start", F.col("_on") & ~F.coalesce(F.lag("_on").over(w), F.lit(False)))
        .withColumn(
            "_runs",
            F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    return started.withColumn(out, F.when(F.col("_on"), F.col("_runs").cast("int"))).drop("_on", "_start", "_runs")
