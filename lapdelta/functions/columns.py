"""Built-in column expressions; everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def as_int(c: str | Column) -> Column:
    """A whole-number double as an integer; NaN and out-of-range values become null.

    ANSI mode raises when NaN is cast to an integer, so NaN is nulled first.
    """
    return nan_to_null(c).try_cast("int")


def is_timed(lap_time: str | Column = "LapTime_seconds") -> Column:
    """A lap is timed when its lap time is neither null nor NaN."""
    c = _col(lap_time)
    return c.isNotNull() & ~F.isnan(c)


def is_legal(lap_time: str | Column = "LapTime_seconds", deleted: str | Column = "Deleted") -> Column:
    """Timed and not struck off: ``Deleted`` is null or 0."""
    d = _col(deleted)
    return is_timed(lap_time) & (d.isNull() | (d == 0))


def natural_key(*parts: str | Column) -> Column:
    """Readable key: the parts as text joined by '-'; null when any part is null.

    ``concat`` is used rather than ``concat_ws`` because the latter skips nulls.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def staged_session() -> list[Column]:
    """Raw session columns renamed and typed as the staged models carry them."""
    return [
        F.col("series"),
        F.col("season"),
        F.col("round").cast("int").alias("round_number"),
        F.col("session").alias("session_name"),
    ]
