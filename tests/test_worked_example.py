"""The hand-worked two-driver example: four grid intervals and 100 m segments.

The two drivers, their laps and their traces are made up so that every value can be
worked out by hand.
"""

import pytest

from lapdelta.plans.gaps import build_gap_tables
from lapdelta.plans.laps import current_laps
from tests.rows import lap_rows, sample_rows


@pytest.fixture(scope="module")
def tables(spark):
    laps = lap_rows(
        spark,
        [
            {"Driver": "AAA", "LapNumber": 1.0, "LapTime_seconds": 10.0, "Team": "T1"},
            {"Driver": "BBB", "LapNumber": 1.0, "LapTime_seconds": 11.0, "Team": "T2"},
        ],
    )
    trace = {
        "AAA": [(0, 0, 100), (100, 4, 200), (200, 10, 150)],
        "BBB": [(30, 0, 110), (120, 3, 0), (120, 4, 50), (240, 11, 160)],
    }
    samples = sample_rows(
        spark,
        [
            {"Driver": d, "LapNumber": 1.0, "Distance": float(a), "Time_seconds": float(b), "Speed": float(c)}
            for d, pts in trace.items()
            for a, b, c in pts
        ],
    )
    return build_gap_tables(current_laps(laps), samples, intervals=4, segment_m=100)


def test_grid_and_delta(tables):
    grid, delta, _ = tables
    bbb = {r.grid_index: r for r in grid.where("driver_code = 'BBB'").collect()}
    assert sorted(bbb) == [1, 2, 3, 4]
    assert [bbb[k].elapsed_seconds_at_grid for k in (1, 2, 3, 4)] == [1.0, 4.0, 7.5, 11.0]
    assert [bbb[k].speed_kph for k in (1, 2, 3, 4)] == [110.0, 50.0, 50.0, 160.0]
    assert [bbb[k].nominal_distance_m for k in (1, 2, 3, 4)] == [55.0, 110.0, 165.0, 220.0]
    d = {r.grid_index: r for r in delta.where("driver_code = 'BBB'").collect()}
    assert [d[k].delta_to_pole_seconds for k in (1, 2, 3, 4)] == [-1.0, 0.0, 0.5, 1.0]
    assert [d[k].delta_change_seconds for k in (1, 2, 3, 4)] == [None, 1.0, 0.5, 0.5]
    pole = delta.where("driver_code = 'AAA'").collect()
    assert len(pole) == 5 and all(r.delta_to_pole_seconds == 0.0 for r in pole)


def test_segment_fact(tables):
    fact = {r.segment_start_m: r for r in tables[2].where("driver_code = 'BBB'").collect()}
    assert sorted(fact) == [0, 100, 200]
    got = [
        (
            r.delta_change_seconds,
            r.cumulative_delta_seconds,
            r.avg_speed_kph,
            r.pole_avg_speed_kph,
            r.min_speed_kph,
            r.grid_points,
        )
        for r in (fact[0], fact[100], fact[200])
    ]
    assert got == [(0.0, -1.0, 110.0, 100.0, 110.0, 1), (1.5, 0.5, 50.0, 200.0, 50.0, 2), (0.5, 1.0, 160.0, 150.0, 160.0, 1)]
    r = fact[200]
    assert (r.total_gap_seconds, r.is_pole_sitter, r.team, r.segment_end_m) == (1.0, False, "T2", 300)
    assert r.gap_id == "Test Cup-2025-1-Q-BBB-200"
    # Changes add up to the final delta minus the first one, not to the total gap.
    assert sum(x.delta_change_seconds for x in fact.values()) == 2.0


def test_pole_sitter_flag(tables):
    aaa = tables[2].where("driver_code = 'AAA'").collect()
    assert aaa and all(r.is_pole_sitter and r.total_gap_seconds == 0.0 for r in aaa)
