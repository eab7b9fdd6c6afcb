"""Lap lengths behind the grid's metres, and sessions without a current lap. All rows are made up for the tests."""

import math

from lapdelta.plans.gaps import build_grid
from lapdelta.plans.laps import current_laps
from lapdelta.plans.telemetry import build_lap_lengths, build_mean_lap_lengths
from lapdelta.plans.traces import build_trace_coverage
from tests.rows import lap_rows, sample_rows


def trace(driver, *points):
    """Samples of lap 1 from ``(metres, seconds)``."""
    return [{"Driver": driver, "LapNumber": 1.0, "Distance": a, "Time_seconds": b, "Speed": 100.0} for a, b in points]


def test_metres_follow_the_mean_of_all_measured_laps(spark):
    laps = lap_rows(spark, [{"Driver": d, "LapNumber": 1.0, "LapTime_seconds": 90.0} for d in ("AAA", "BBB", "CCC", "DDD")])
    samples = sample_rows(
        spark,
        [
            *trace("AAA", (0.0, 0.0), (500.0, 45.0), (1000.0, 90.0)),
            # The furthest sample has no time: it counts for the length, not for the grid.
            *trace("BBB", (0.0, 0.0), (900.0, 80.0), (1200.0, math.nan)),
            *trace("BBB", (1200.0, math.nan)),
            # No sample can be used, but the lap is measured.
            *trace("CCC", (1400.0, math.nan)),
            *trace("DDD", (math.nan, 1.0)),
        ],
    )
    current = current_laps(laps)
    mean = build_mean_lap_lengths(build_lap_lengths(current, samples)).first()
    assert (mean.reference_lap_distance_m, mean.drivers_measured) == (1200.0, 3)
    grid = build_grid(current, samples, intervals=4).collect()
    assert {(r.driver_code, r.grid_index) for r in grid} == {(d, k) for d in ("AAA", "BBB") for k in range(5)}
    assert all(r.nominal_distance_m == r.grid_relative_position * 1200.0 for r in grid)
    assert [r.elapsed_seconds_at_grid for r in sorted(grid) if r.driver_code == "BBB"] == [0.0, 20.0, 40.0, 60.0, 80.0]


def test_a_session_of_ambiguous_laps_has_a_coverage_row(spark):
    one = {"Driver": "AAA", "LapNumber": 1.0, "round": "02"}
    laps = lap_rows(spark, [{**one, "LapTime_seconds": 90.0}, {**one, "LapTime_seconds": 91.0}])
    samples = sample_rows(spark, trace("BBB", (0.0, 0.0)))
    rows = {tuple(r)[2:] for r in build_trace_coverage(laps, samples).collect()}
    assert rows == {(2, "Q", 0, 0, 0, 0), (1, "Q", 0, 0, 0, 1)}
