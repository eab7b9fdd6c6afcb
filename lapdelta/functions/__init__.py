"""Column expressions shared by the jobs: NaN handling, typed casts, readable keys, lap flags."""

from lapdelta.functions.columns import (
    as_int,
    is_legal,
    is_timed,
    natural_key,
    nan_to_null,
    staged_session,
)
from lapdelta.functions.formatting import fixed_decimals

__all__ = [
    "as_int",
    "fixed_decimals",
    "is_legal",
    "is_timed",
    "natural_key",
    "nan_to_null",
    "staged_session",
]
