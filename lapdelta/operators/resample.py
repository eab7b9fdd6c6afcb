"""As-of matching of irregular traces onto a regular grid, and linear resampling.

Spark has no public as-of join. For a *regular* grid none is needed: every sample
owns the grid points from its own position up to (not including) the position of
the next sample in position order, and the last sample owns everything after it.
Exploding each sample's owned index range gives, for every grid point, the sample
with the greatest position at or before it - the as-of match - with no join and no
comparison of grid points against every sample.

Among samples at the same position the last one in trace order owns the range; the
earlier ones own empty ranges. The wide index range ``floor(p * n) .. ceil(q * n)``
followed by an exact comparison keeps points on interval boundaries exact.

All windows partition by the trace key only, so the work is one exchange on that
key and a few sorts of one trace at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridAxis:
    """A regular grid ``value(k)`` for integer ``k``.

    ``per_unit`` gives ``k / per_unit`` (a relative grid: 500 points per unit puts
    ``k = 0..500`` on ``0..1``); ``step`` gives ``k * step`` (marks every 100 m).
    """

    per_unit: float | None = None
    step: float | None = None

    def value(self, k: Column) -> Column:
        if self.per_unit is not None:
            return k.cast("double") / F.lit(float(self.per_unit))
        return k.cast("double") * F.lit(float(self.step))

    def floor_index(self, pos: Column) -> Column:
        if self.per_unit is not None:
            return F.floor(pos * F.lit(float(self.per_unit)))
        return F.floor(pos / F.lit(float(self.step)))

    def ceil_index(self, pos: Column) -> Column:
        if self.per_unit is not None:
            return F.ceil(pos * F.lit(float(self.per_unit)))
        return F.ceil(pos / F.lit(float(self.step)))


def asof_on_grid(
    samples: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    position: str,
    axis: GridAxis,
    max_index: Column,
    index_col: str = "grid_index",
    value_col: str = "grid_value",
    kept: Column | None = None,
) -> DataFrame:
    """For every grid point ``0..max_index`` of every trace, the as-of (backward) sample.

    ``samples`` has one row per sample; ``group`` names a trace and ``order`` orders
    its samples. ``max_index`` is evaluated per sample and must be the same for all
    samples of a trace. The result has one row per (trace, grid point) that has a
    sample at or before it: the sample's columns plus ``index_col`` and ``value_col``.
    It also keeps ``_order_index`` (the sample's number in trace order), used to find
    the sample that follows the anchor in time. Samples for which ``kept`` holds have one
    more row without an index, whether or not they own a grid point.
    """
    group = list(group)
    w_order = Window.partitionBy(*group).orderBy(*order)
    w_pos = Window.partitionBy(*group).orderBy(F.col(position), F.col("_order_index"))
    owned_indexes = F.when(F.col("_k_lo") <= F.col("_k_hi"), F.sequence(F.col("_k_lo"), F.col("_k_hi")))
    exact = (F.col(position) <= F.col(value_col)) & (
        F.col("_next_pos").isNull() | (F.col(value_col) < F.col("_next_pos"))
    )
    if kept is not None:
        no_index = F.array(F.lit(None).cast("int"))
        owned_indexes = F.when(kept, F.concat(F.coalesce(owned_indexes, F.slice(no_index, 1, 0)), no_index)).otherwise(owned_indexes)
        exact = exact | F.col(index_col).isNull()
    return (
        samples.withColumn("_order_index", F.row_number().over(w_order))
        .withColumn("_next_pos", F.lead(position).over(w_pos))
        .withColumn("_k_lo", F.greatest(F.lit(0), axis.floor_index(F.col(position))).cast("int"))
        .withColumn(
            "_k_hi",
            F.least(
                max_index.cast("int"),
                F.coalesce(axis.ceil_index(F.col("_next_pos")).cast("int"), max_index.cast("int")),
            ),
        )
        .withColumn(index_col, F.explode(owned_indexes))
        .withColumn(value_col, axis.value(F.col(index_col)))
        .where(exact)
        .drop("_k_lo", "_k_hi", "_next_pos")
    )


def resample_on_grid(
    samples: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    distance: str,
    time: str,
    carry: Sequence[str],
    intervals: int = 500,
    trace_rows: bool = False,
) -> DataFrame:
    """Resample traces onto ``intervals + 1`` relative positions with linear interpolation.

    Per trace, ``L`` is the largest ``distance`` (traces with ``L <= 0`` give no rows)
    and ``p = distance / L``. At grid point ``g = k / intervals`` the anchor is the
    sample with the greatest ``p <= g`` (the last in order among equal ``p``) and
    ``next`` is the sample after the anchor in ``order``. The time at ``g`` is the
    anchor's time when there is no next sample, else
    ``t0 + (t1 - t0) * (g - p0) / (p1 - p0)``; points with ``p1 = p0`` or no anchor are
    dropped. ``carry`` columns are taken from the anchor. Samples without a distance
    match nothing. They must come first in ``order``.

    With ``trace_rows``, every trace has one more row without ``grid_index``, with the
    ``carry`` columns of its first sample, even if the trace reaches no grid point.

    Returns ``group`` + ``grid_index`` (int), ``grid_relative_position``, ``carry``,
    ``elapsed_at_grid`` and ``trace_length`` (the trace's ``L``).
    """
    group = list(group)
    w_order = Window.partitionBy(*group).orderBy(*order)
    whole = w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prepared = (
        samples.withColumn("trace_length", F.max(distance).over(whole))
        .withColumn("_p", F.when(F.col("trace_length") > 0, F.col(distance) / F.col("trace_length")))
        .withColumn("_next_p", F.lead("_p").over(w_order))
        .withColumn("_next_t", F.lead(time).over(w_order))
    )
    first = None
    if trace_rows:
        prepared = prepared.withColumn("_first", F.row_number().over(w_order) == 1)
        first = F.col("_first")
    usable = F.col("_p").isNotNull()
    axis = GridAxis(per_unit=float(intervals))
    matched = asof_on_grid(
        prepared.where(usable if first is None else usable | first),
        group,
        order,
        "_p",
        axis,
        F.lit(intervals),
        index_col="grid_index",
        value_col="grid_relative_position",
        kept=first,
    )
    g = F.col("grid_relative_position")
    t0, t1, p0, p1 = F.col(time), F.col("_next_t"), F.col("_p"), F.col("_next_p")
    elapsed = F.when(p1.isNull(), t0).otherwise(t0 + (t1 - t0) * F.try_divide(g - p0, p1 - p0))
    return (
        matched.withColumn("elapsed_at_grid", elapsed)
        .where(F.col("elapsed_at_grid").isNotNull() | F.col("grid_index").isNull())
        .select(*group, "grid_index", "grid_relative_position", *carry, "elapsed_at_grid", "trace_length")
    )
