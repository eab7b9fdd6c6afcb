"""Fixed-decimal text for reports and CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(c: str | Column, decimals: int) -> Column:
    """Number as text with exactly ``decimals`` digits after the point; null stays null.

    Negative values carry '-'. A value exactly halfway between two outputs is rounded
    half up by ``format_string``, which may differ by one in the last digit from a
    round-half-even formatter.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c))
