"""Whole sessions are replaced, emptied ones included, and teammates are paired in full.

All laps here are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lapdelta.plans.build import BuildFolders, build_marts, refresh_stale_sessions
from lapdelta.plans.reports import read_gap_csv, write_gap_csv
from lapdelta.plans.traces import teammate_pairs
from lapdelta.schemas import LAP_TIMES, SESSION_RAW
from lapdelta.sources.sinks import read_sessions, session_keys, write_sessions
from tests.rows import lap_rows, sample_rows


def laps(spark, *rows):
    """Raw laps of round ``01`` or ``02``: (round, driver, lap, seconds, team)."""
    values = [
        {"series": "s", "season": 2024, "round": r, "session": "Q", "Driver": d, "DriverNumber": "1", "LapNumber": float(n),
         "LapTime_seconds": t, "Team": team, "ingested_at": datetime(2024, 1, 1)}
        for r, d, n, t, team in rows
    ]
    return spark.createDataFrame([tuple(v.get(f.name) for f in LAP_TIMES.fields) for v in values], LAP_TIMES)


def test_session_keys_prune_partitions(spark, tmp_path):
    path = str(tmp_path / "laps")
    table = laps(spark, ("01", "AAA", 1, 80.0, "x"), ("02", "AAA", 1, 81.0, "x"))
    write_sessions(table, path, SESSION_RAW, replaced=table)
    keys = session_keys(table.where(F.col("round") == "02"), SESSION_RAW)
    found = read_sessions(spark, path).join(keys, SESSION_RAW, "left_semi")
    assert [r["round"] for r in found.collect()] == ["02"]
    assert "dynamicpruning" in found._jdf.queryExecution().toString()


def test_three_drivers_of_a_team_make_three_pairs(spark):
    rows = laps(
        spark, ("01", "CCC", 1, 80.0, " Red "), ("01", "AAA", 1, 81.0, "red"), ("01", "BBB", 1, None, "RED"),
        ("01", "BBB", 2, 80.0, "zed"), ("01", "DDD", 1, 80.0, None), ("02", "DDD", 1, 80.0, "red"),
    )
    pairs = {(r.team, r.driver_a, r.driver_b) for r in teammate_pairs(rows).collect()}
    assert pairs == {("RED", "AAA", "BBB"), ("RED", "AAA", "CCC"), ("RED", "BBB", "CCC")}


def test_a_reader_sees_the_old_or_the_new_session(spark, tmp_path):
    path = str(tmp_path / "laps")
    write_sessions(laps(spark, ("01", "AAA", 1, 80.0, "x"), ("02", "AAA", 1, 81.0, "x")), path, SESSION_RAW)
    before = read_sessions(spark, path)
    write_sessions(laps(spark, ("01", "BBB", 1, 70.0, "x")), path, SESSION_RAW)
    assert {(r["round"], r.Driver) for r in before.collect()} == {("01", "AAA"), ("02", "AAA")}
    assert {(r["round"], r.Driver) for r in read_sessions(spark, path).collect()} == {("01", "BBB"), ("02", "AAA")}


def test_a_write_that_stops_midway_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "laps")
    write_sessions(laps(spark, ("01", "AAA", 1, 80.0, "x")), path, SESSION_RAW)
    broken = laps(spark, ("01", "BBB", 1, 70.0, "x")).withColumn("Team", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_sessions(broken, path, SESSION_RAW)
    assert [r.Driver for r in read_sessions(spark, path).collect()] == ["AAA"]


def test_sessions_keep_their_types(spark, tmp_path):
    path = str(tmp_path / "laps")
    table = laps(spark, ("01", "AAA", 1, 80.0, "x")).withColumn("session", F.lit("1"))
    write_sessions(table, path, SESSION_RAW)
    assert read_sessions(spark, path).schema["session"].dataType == table.schema["session"].dataType
    assert read_sessions(spark, path).first()["round"] == "01"


def test_a_failing_session_keeps_its_published_rows(spark, tmp_path):
    folders = BuildFolders(str(tmp_path / "build"))
    best = {"Driver": "AAA", "LapNumber": 1.0, "LapTime_seconds": 90.0, "Team": "x"}
    trace = [{"Driver": "AAA", "LapNumber": 1.0, "Distance": 10.0 * k, "Time_seconds": 0.9 * k, "Speed": 99.0} for k in range(101)]
    samples = sample_rows(spark, trace)
    sectors = {"Sector1Time_seconds": 30.0, "Sector2Time_seconds": 30.0, "Sector3Time_seconds": 30.0}
    assert build_marts(spark, lap_rows(spark, [{**best, **sectors}]), samples, folders).first().published
    published = read_sessions(spark, folders.path("marts/segment_gap_fact")).count()
    wrong = {**sectors, "Sector3Time_seconds": 50.0}
    assert not build_marts(spark, lap_rows(spark, [{**best, **wrong}]), samples, folders).first().published
    assert read_sessions(spark, folders.path("marts/segment_gap_fact")).count() == published > 0


def test_refreshing_empty_tables_gives_an_empty_fact(spark, tmp_path):
    fact = refresh_stale_sessions(spark, lap_rows(spark, []), sample_rows(spark, []), BuildFolders(str(tmp_path / "none")))
    assert fact.count() == 0


def test_a_driver_who_left_a_session_has_no_csv_file(spark, tmp_path):
    path = str(tmp_path / "csv")
    columns = "series string, season int, round_number int, session_name string, driver_code string, segment_start_m int"
    columns += ", segment_end_m int, delta_change_seconds double, cumulative_delta_seconds double, min_speed_kph double"
    rows = [("s", 2024, 1, "Q", driver, start, start + 100, 0.1, -0.2, None) for driver in ("AAA", "BBB") for start in (0, 100, 1000)]
    write_gap_csv(spark.createDataFrame(rows, columns), path)
    write_gap_csv(spark.createDataFrame(rows[:3], columns), path)
    back = read_gap_csv(spark, path).collect()
    assert [tuple(r)[4:] for r in back] == [("AAA", str(k), str(k + 100), "0.1000", "-0.2000", "") for k in (0, 100, 1000)]


def test_several_tasks_open_the_files_of_many_small_sessions(spark, tmp_path):
    write_sessions(laps(spark, *[(f"{k:02d}", "AAA", 1, 80.0, "x") for k in range(1, 25)]), str(tmp_path), SESSION_RAW)
    files = [file.name for file in tmp_path.glob("rows/**/*.parquet")]
    assert len(files) == 24
    assert len({name.split("-")[1] for name in files}) > 1


@pytest.mark.parametrize("job", [build_marts, refresh_stale_sessions])
def test_telemetry_is_read_in_full_only_once(spark, tmp_path, job):
    """A refresh also looks up delivery times, for which it doesn't need the speeds."""
    read = spark.sparkContext.accumulator(0)

    def counted(speed):
        read.add(1)
        return speed

    trace = [{"Driver": "AAA", "LapNumber": 1.0, "Distance": 10.0 * k, "Time_seconds": 0.9 * k, "Speed": 99.0} for k in range(101)]
    samples = sample_rows(spark, trace).withColumn("Speed", F.udf(counted, "double")("Speed"))
    best = lap_rows(spark, [{"Driver": "AAA", "LapNumber": 1.0, "LapTime_seconds": 90.0, "Team": "x"}])
    assert job(spark, best, samples, BuildFolders(str(tmp_path / "build"))).count() > 0
    assert read.value == len(trace)
