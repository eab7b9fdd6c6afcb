"""The set of tables one build produces, shared by the quality checks and the marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapdelta.plans.gaps import (
    best_lap_keys,
    build_delta,
    build_final_delta,
    build_segment_fact,
    driver_lap_figures,
    resample_best_laps,
    session_poles,
)
from lapdelta.plans.laps import (
    build_best_lap_times,
    build_driver_dimension,
    build_pole_times,
    build_staged_laps,
    current_laps,
)
from lapdelta.plans.telemetry import count_samples, distinct_samples
from lapdelta.schemas import LAP_KEY_RAW
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import stash


@dataclass(frozen=True)
class BuiltTables:
    """Staged, intermediate and mart tables of one build, plus the raw laps they came from.

    Staged telemetry is represented by its counts per lap, which hold all that the checks need.
    """

    raw_laps: DataFrame
    laps: DataFrame
    stage_laps: DataFrame
    sample_counts: DataFrame
    resample_to_grid: DataFrame
    delta_to_pole: DataFrame
    driver_dimension: DataFrame
    segment_gap_fact: DataFrame
    final_delta: DataFrame
    best_lap_time: DataFrame
    pole_time: DataFrame


def build_tables(
    raw_laps: DataFrame, raw_telemetry: DataFrame, laps: DataFrame | None = None, materialize: bool = False
) -> BuiltTables:
    """Define every built table from the raw laps and telemetry.

    ``laps`` may pass already landed current laps; by default they are derived from
    ``raw_laps``. With ``materialize``, the telemetry-derived stages are written once
    to the shared work folder before the next stage reads them, and so are the small lap
    tables, so tables read by several checks are computed once.
    """
    keep = stash if materialize else (lambda df, label: df)
    laps = keep(current_laps(raw_laps) if laps is None else laps, "built-laps")
    figures = keep(driver_lap_figures(laps), "built-figures")
    samples = distinct_samples(raw_telemetry.join(best_lap_keys(figures), LAP_KEY_RAW, "left_semi"))
    grid = keep(resample_best_laps(samples), "built-grid")
    delta = keep(build_delta(grid, session_poles(figures)), "built-delta")
    return BuiltTables(
        raw_laps=raw_laps,
        laps=laps,
        stage_laps=build_staged_laps(laps),
        sample_counts=keep(count_samples(raw_telemetry), "sample-counts"),
        resample_to_grid=grid,
        delta_to_pole=delta,
        driver_dimension=build_driver_dimension(laps),
        segment_gap_fact=keep(build_segment_fact(delta, figures), "built-fact"),
        final_delta=build_final_delta(delta),
        best_lap_time=build_best_lap_times(laps),
        pole_time=build_pole_times(laps),
    )


def built_from_root(spark: SparkSession, root: str) -> BuiltTables:
    t = RawTables(spark, root)
    return build_tables(t.laps(), t.telemetry())


def materialized_from_root(spark: SparkSession, root: str) -> BuiltTables:
    """Built tables of ``root``, each stage written once to the shared work folder."""
    t = RawTables(spark, root)
    return build_tables(t.laps(), t.telemetry(), materialize=True)
