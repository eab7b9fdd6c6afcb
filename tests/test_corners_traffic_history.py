"""Corner, pattern, traffic and history jobs against direct computation and the laws that tie them together.

Laps, traces and corners that are built here are made up for the tests.
"""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from lapdelta.plans import corners, on_track, patterns
from lapdelta.plans.gaps import segment_gaps
from lapdelta.plans.laps import current_laps
from lapdelta.schemas import CIRCUIT_CORNERS, DRIVER_KEY, TIMING_SESSIONS
from tests.rows import SESSION, lap_rows, sample_rows


def catalog(spark, ends, **session):
    row = {**SESSION, "circuit_id": 7, "scheduled_end": ends, **session}
    return spark.createDataFrame([tuple(row.get(name) for name in TIMING_SESSIONS.fieldNames())], TIMING_SESSIONS)


def test_points_belong_to_the_nearest_corner(spark):
    # Corner 3 and 1 are equally far from 150 m; corner 2 has no usable place.
    table = [(1, "Test Cup", 7, 3, 100.0), (2, "Test Cup", 7, 1, 200.0), (3, "Test Cup", 7, 2, float("nan")), (4, "Other", 7, 9, 150.0)]
    laps = lap_rows(spark, [{"Driver": "AAA", "LapNumber": 1.0}, {"Driver": "AAA", "LapNumber": 1.0, "session": "FP1"}])
    rows = [("Test Cup", 2025, 1, name, at) for name in ("Q", "FP1") for at in (0.0, 149.0, 150.0, 151.0, 900.0)]
    points = spark.createDataFrame(rows, "series string, season int, round_number int, session_name string, nominal_distance_m double")
    found = corners.at_corners(points, laps, catalog(spark, None), spark.createDataFrame(table, CIRCUIT_CORNERS))
    assert {(r.session_name, r.nominal_distance_m): r.corner_number for r in found.collect()} == {
        ("Q", 0.0): 3, ("Q", 149.0): 3, ("Q", 150.0): 1, ("Q", 151.0): 1, ("Q", 900.0): 1
    }


def test_measured_corners_are_the_slowest_places(spark):
    speeds = {k: 200.0 for k in range(501)} | {5: 50.0, 100: 90.0, 105: 90.0, 300: 80.0, 496: 60.0}
    rows = [("Test Cup", 2025, 1, "Q", driver, k, v) for driver in "AB" for k, v in speeds.items()]
    rows.append(("Test Cup", 2025, 1, "Q", "C", 300, None))
    grid = spark.createDataFrame(rows, "series string, season int, round_number int, session_name string, driver_code string, grid_index int, speed_kph double")
    sessions = spark.createDataFrame([("Test Cup", 2025, 1, "Q", 7)], "series string, season int, round_number int, session_name string, circuit_id long")
    circuits = spark.createDataFrame([(7, 5000.0)], "circuit_id long, nominal_length_m double")
    published = spark.createDataFrame([(1, "Test Cup", 7, 4, 1010.0)], CIRCUIT_CORNERS)
    found = corners.build_measured_corners(grid, sessions, circuits, published).orderBy("corner_number").collect()
    slow = [tuple(r)[3:] for r in found if r.mean_speed_kph < 200]
    assert slow == [(1000.0, 90.0, 2, 4, -10.0), (3000.0, 80.0, 2, 4, 1990.0)]


def test_the_car_ahead_is_the_last_other_driver_to_pass(spark):
    rng = random.Random(4)
    passes = {(mark, rng.choice("ABCD"), lap, rng.randint(0, 40)) for mark in range(30) for lap in range(rng.randint(1, 25))}
    rows = spark.createDataFrame(sorted(passes), "mark int, driver_code string, lap_number int, clock_ms long")
    for row in on_track.with_car_ahead(rows, ["mark"]).collect():
        others = [p for p in passes if p[0] == row.mark and p[1] != row.driver_code and p[3] <= row.clock_ms]
        expected = min(others, key=lambda p: (-p[3], p[1], p[2]), default=None)
        assert (tuple(row.ahead) if row.ahead else None) == (expected and expected[1:])


def test_traffic_on_a_best_lap(spark):
    laps = [("AAA", 1.0, 20.0, 100.0), ("BBB", 1.0, 25.0, 101.5), ("CCC", 1.0, None, 99.0), ("DDD", 1.0, 20.0, None)]
    table = [{"Driver": d, "LapNumber": n, "LapTime_seconds": t, "LapStartTime_seconds": start} for d, n, t, start in laps]
    pace = {"AAA": 0.1, "BBB": 0.09, "CCC": 0.2, "DDD": 0.1}
    samples = [
        {"Driver": d, "LapNumber": 1.0, "Distance": 100.0 * k, "Time_seconds": 100 * k * pace[d], "Speed": 1.0} for d in pace for k in range(2)
    ]
    found = on_track.build_traffic(current_laps(lap_rows(spark, table)), sample_rows(spark, samples)).collect()
    assert {r.driver_code: tuple(r)[5:] for r in found} == {"AAA": (1.0, 0, "CCC", 1), "BBB": (0.5, 100, "AAA", 1)}


def test_replay_follows_each_lap_by_the_second(spark):
    laps = [{"Driver": d, "LapNumber": 1.0, "LapStartTime_seconds": start} for d, start in (("AAA", 10.5), ("BBB", 12.0), ("CCC", None))]
    samples = [
        {"Driver": d, "LapNumber": 1.0, "Distance": a, "Time_seconds": b, "Speed": a} for d in ("AAA", "BBB", "CCC") for a, b in ((0.0, 0.0), (50.0, 1.0), (150.0, 2.0))
    ]
    found = on_track.build_replay(current_laps(lap_rows(spark, laps)), sample_rows(spark, samples)).collect()
    assert {(r.driver_code, r.clock_seconds): tuple(r)[7:] for r in found} == {
        ("AAA", 11): (25.0, 0.0, 1), ("AAA", 12): (100.0, 50.0, 2),
        ("BBB", 12): (0.0, 0.0, 2), ("BBB", 13): (50.0, 50.0, 1), ("BBB", 14): (150.0, 150.0, 1),
    }


def test_turning_point(spark):
    deltas = {"AAA": [0.0, -0.2, -0.3, -0.3, 0.1, -0.1, 0.4], "BBB": [0.0, 0.1], "CCC": [-0.1, -0.2]}
    rows = [("s", 2025, 1, "Q", driver, k, 10.0 * k, gap) for driver, gaps in deltas.items() for k, gap in enumerate(gaps)]
    columns = "series string, season int, round_number int, session_name string, driver_code string, grid_index int, nominal_distance_m double"
    found = patterns.build_turning_points(spark.createDataFrame(rows, columns + ", delta_to_pole_seconds double")).collect()
    assert {r.driver_code: tuple(r)[5:] for r in found} == {
        "AAA": (0.3, 20.0, 50.0, 0.4, 0.5), "BBB": (0.0, None, None, 0.1, None), "CCC": (0.2, 10.0, 10.0, -0.2, 0.0)
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_add_up_to_those_of_the_segment_fact(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    fact = segment_gaps(spark, root).collect()
    total, season = defaultdict(float), defaultdict(float)
    for row in fact:
        total[tuple(row[c] for c in DRIVER_KEY)] += row.delta_change_seconds
    by_corner, causes = defaultdict(float), defaultdict(float)
    for row in corners.corner_gap_fact(spark, root).collect():
        by_corner[tuple(row[c] for c in DRIVER_KEY)] += row.delta_change_seconds
    for row in corners.corner_gap_causes(spark, root).collect():
        causes[tuple(row[c] for c in DRIVER_KEY)] += row.delta_change_seconds
    assert by_corner
    assert by_corner == pytest.approx({key: total[key] for key in by_corner})
    assert causes == pytest.approx(by_corner)
    gap_by_speed = patterns.season_gap_by_speed(spark, root).collect()
    for row in gap_by_speed:
        season[row.series, row.season, row.session_name, row.driver_code] += row.total_change_seconds
    expected = defaultdict(float)
    for (series, year, _, name, driver), change in total.items():
        expected[series, year, name, driver] += change
    assert season == pytest.approx({key: expected[key] for key in season})

    changes = {(*[r[c] for c in DRIVER_KEY], r.segment_start_m): r.delta_change_seconds for r in fact}
    losses = patterns.repeated_segment_losses(spark, root).collect()
    best = {(*[r[c] for c in DRIVER_KEY], r.segment_start_m): r.best_lap_change_seconds for r in losses if r.best_lap_change_seconds is not None}
    assert best == pytest.approx(changes)
    assert all(0 <= r.laps_losing <= r.laps for r in losses)


def rows(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())
