"""Generic table operators, each a composition of built-in DataFrame operations."""

from lapdelta.operators.asof import asof_backward
from lapdelta.operators.components import connected_components
from lapdelta.operators.latest import LatestRows, latest_per_key
from lapdelta.operators.ordered import number_distinct_rows
from lapdelta.operators.resample import resample_on_grid
from lapdelta.operators.runs import held_values, run_ids

__all__ = [
    "LatestRows",
    "asof_backward",
    "connected_components",
    "held_values",
    "latest_per_key",
    "number_distinct_rows",
    "resample_on_grid",
    "run_ids",
]
