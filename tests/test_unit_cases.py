"""Lap selection over random laps of several sessions, the compared driver, and durations.

All laps are made up for the tests.
"""

import datetime
import math
import random

from lapdelta.functions.durations import durations_to_seconds
from lapdelta.plans.gaps import driver_lap_figures, session_poles
from lapdelta.plans.laps import best_laps, build_excluded_drivers, current_laps
from tests.rows import lap_rows


def test_best_laps_and_excluded_drivers_of_random_sessions(spark):
    """Few different times make many ties; null and NaN times are no timed laps."""
    draw = random.Random(8)
    rows = [
        {"round": r, "Driver": d, "LapNumber": float(n), "LapTime_seconds": draw.choice([None, float("nan"), 70.5, 71.0]), "Deleted": n % 2}
        for r in ("03", "04", "05")
        for d in ("PAA", "PBB", "PCC", "PDD", "PEE")
        for n in range(1, draw.choice([2, 3, 5]))
    ]
    best, without = {}, {r: set() for r in ("03", "04", "05")}
    for row in rows:
        without[row["round"]].add(row["Driver"])
    for row in rows:
        if row["LapTime_seconds"] is not None and not math.isnan(row["LapTime_seconds"]):
            key = row["round"], row["Driver"]
            best[key] = min(best.get(key, (99.0, 0.0)), (row["LapTime_seconds"], row["LapNumber"]))
            without[row["round"]].discard(row["Driver"])
    raw = lap_rows(spark, rows)
    laps = current_laps(raw)
    assert {(r["round"], r.Driver): (r.LapTime_seconds, r.LapNumber) for r in best_laps(laps).collect()} == best
    excluded = {r.round_number: r.excluded_drivers for r in build_excluded_drivers(laps, raw).collect()}
    assert excluded == {int(r): ", ".join(sorted(drivers)) for r, drivers in without.items()}
    assert any(without.values())


def test_pole_driver_skips_deleted_laps(spark):
    raw = lap_rows(
        spark,
        [
            {"Driver": "AAA", "LapNumber": 1.0, "LapTime_seconds": 80.0, "Deleted": 1},
            {"Driver": "BBB", "LapNumber": 1.0, "LapTime_seconds": 80.5, "Deleted": 0},
            {"Driver": "CCC", "LapNumber": 2.0, "LapTime_seconds": 80.5},
        ],
    )
    figures = driver_lap_figures(current_laps(raw))
    assert [r.pole_driver_code for r in session_poles(figures).collect()] == ["BBB"]
    assert {r.Driver: r.pole_lap_time_seconds for r in figures.collect()} == {"AAA": 80.0, "BBB": 80.0, "CCC": 80.0}


def test_durations_become_seconds(spark):
    rows = [(datetime.timedelta(hours=1, milliseconds=250), "a"), (None, "b")]
    found = durations_to_seconds(spark.createDataFrame(rows, "LapStartTime interval day to second, Compound string"))
    assert found.columns == ["Compound", "LapStartTime_seconds"]
    assert [tuple(r) for r in found.collect()] == [("a", 3600.25), ("b", None)]
