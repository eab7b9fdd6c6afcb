"""Duration columns as float seconds, the unit every table stores them in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def interval_seconds(c: str | Column) -> Column:
    """A day-time interval as double seconds (microsecond precision).

    An interval cannot be cast straight to a double, and a cast to a decimal counts
    the interval's last unit, so the value goes through microseconds.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.unix_micros(F.timestamp_micros(F.lit(0)) + c).cast("double") / F.lit(1e6)).alias("seconds")


def durations_to_seconds(df: DataFrame) -> DataFrame:
    """Replace every day-time interval column ``X`` with a double ``X_seconds``, appended last.

    Other columns keep their order and values; null durations stay null.
    """
    kept = [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, T.DayTimeIntervalType)]
    converted = [
        interval_seconds(f.name).alias(f"{f.name}_seconds")
        for f in df.schema.fields
        if isinstance(f.dataType, T.DayTimeIntervalType)
    ]
    return df.select(*kept, *converted)
