"""Latest row per key, with keys whose latest rows disagree set aside.

A feed may deliver the same record several times (exact repeats) and later correct
it (a newer delivery). The current row of a key is its newest delivery. When the
newest deliveries of a key differ in any column, there is no way to tell which one
is right: the key is ambiguous and its rows go to quarantine instead.

The work is one hash exchange on the key followed by window aggregates over the
key's rows, so a key never needs more than its own rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LatestRows:
    """Current rows (one per unambiguous key) and the quarantined rows of ambiguous keys."""

    current: DataFrame
    quarantine: DataFrame


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> LatestRows:
    """Split ``df`` into the newest row of every key and the rows of ambiguous keys.

    Among a key's rows those with the greatest ``order_col`` are its latest; exact
    repeats count once. Two latest rows that differ in any column (nulls equal to
    nulls, NaN equal to NaN) make the key ambiguous. The quarantine keeps all rows of
    an ambiguous key, older deliveries included, with column ``latest`` marking the
    newest ones.
    """
    key = list(key)
    cols = df.columns
    rest = [c for c in cols if c not in key]
    by_key = Window.partitionBy(*key)
    record = F.struct(*[F.col(c) for c in rest])

    flagged = (
        df.withColumn("_newest", F.max(order_col).over(by_key))
        .withColumn("_is_latest", F.col(order_col) == F.col("_newest"))
        .withColumn("_lo", F.min(F.when(F.col("_is_latest"), record)).over(by_key))
        .withColumn("_hi", F.max(F.when(F.col("_is_latest"), record)).over(by_key))
        .withColumn("_ambiguous", ~F.col("_lo").eqNullSafe(F.col("_hi")))
    )
    # One row per unambiguous key; numbering within the same window partition keeps
    # the exchange already made on the key instead of adding one for a de-duplication.
    first = F.row_number().over(by_key.orderBy(F.col(order_col)))
    current = (
        flagged.where(F.col("_is_latest") & ~F.col("_ambiguous"))
        .withColumn("_copy", first)
        .where(F.col("_copy") == 1)
        .select(*cols)
    )
    quarantine = flagged.where(F.col("_ambiguous")).select(*cols, F.col("_is_latest").alias("latest"))
    return LatestRows(current=current, quarantine=quarantine)
