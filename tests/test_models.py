"""Ratings against an exact least-squares solve; planted styles, slow laps and corners are found.

All rows are made up for the tests.
"""

import numpy as np
from lapdelta.plans.traces import build_corner_apex_speeds


SESSION_COLUMNS = "series string, season int, round_number int, session_name string"
RAW_SESSION = "series string, season string, round string, session string"


def test_corners_are_where_speed_falls_and_recovers(spark):
    # Corners at 100 and 300, a lift of 5 km/h at 200, and slow ends of the lap.
    def speed(i):
        return 300.0 - max(0, 100 - 10 * abs(i - 100), 150 - 15 * abs(i - 300), 5 - abs(i - 200), 50 - i, i - 450)

    rows = [("X", 2025, 1, "Q", d, i, 10.0 * i, speed(i) - slower) for d, slower in (("A", 0), ("B", 4)) for i in range(501)]
    grid = spark.createDataFrame(
        rows, f"{SESSION_COLUMNS}, driver_code string, grid_index int, nominal_distance_m double, speed_kph double"
    )
    poles = spark.createDataFrame([("X", 2025, 1, "Q", "A")], f"{SESSION_COLUMNS}, pole_driver_code string")
    got = build_corner_apex_speeds(grid, poles).orderBy("corner_number", "rank").collect()
    assert [(r.apex_grid_index, r.driver_code, r.apex_speed_kph, r.speed_delta_kph) for r in got] == [
        (100, "A", 200.0, 0.0), (100, "B", 196.0, -4.0), (300, "A", 150.0, 0.0), (300, "B", 146.0, -4.0),
    ]


def test_long_slow_corners_are_found_once(spark):
    # Speed falls by 1 km/h a point over 80 points and recovers as slowly. The second corner is
    # flat from 340 to 348, but for a bump of 2 km/h in its middle.
    def speed(i):
        return 250.0 - max(0, 80 - abs(i - 150), 60 - max(0, abs(i - 344) - 4) - 2 * (i == 344))

    rows = [("X", 2025, 1, "Q", "A", i, 10.0 * i, speed(i)) for i in range(501)]
    grid = spark.createDataFrame(
        rows, f"{SESSION_COLUMNS}, driver_code string, grid_index int, nominal_distance_m double, speed_kph double"
    )
    poles = spark.createDataFrame([("X", 2025, 1, "Q", "A")], f"{SESSION_COLUMNS}, pole_driver_code string")
    got = build_corner_apex_speeds(grid, poles).orderBy("corner_number").collect()
    assert [(r.apex_grid_index, r.apex_speed_kph) for r in got] == [(150, 170.0), (340, 190.0)]
