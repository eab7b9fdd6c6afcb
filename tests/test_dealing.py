"""Tables are dealt over more tasks the more rows they have, so that a task's memory stays the same."""

import pytest

from lapdelta.operators import dealing
from lapdelta.plans import on_track, telemetry, traces
from tests.rows import lap_rows, sample_rows

DRIVERS = [f"D{i:02}" for i in range(20)]


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2)
    laps = [{"Driver": d, "LapNumber": 1.0, "LapTime_seconds": 2.0, "LapStartTime_seconds": 5.0} for d in DRIVERS]
    samples = [{"Driver": d, "LapNumber": 1.0, "Distance": 50.0 * t, "Time_seconds": float(t)} for d in DRIVERS for t in range(3)]
    return lap_rows(spark, laps), sample_rows(spark, samples)


def test_samples_are_dealt_by_their_number(tables):
    cleaned = telemetry.cleaned_samples(tables[1])
    assert cleaned.rdd.getNumPartitions() == 30
    assert cleaned.count() == 60


@pytest.mark.parametrize("build", [on_track.build_replay, on_track.build_traffic, traces.build_all_laps_grid])
def test_jobs_over_all_laps_deal_samples(tables, capsys, build):
    build(*tables).explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_laps_are_compared_in_tasks_of_bounded_size(tables, capsys):
    laps, samples = tables
    compared = traces.build_delta_to_own_best(traces.build_all_laps_grid(laps, samples), laps)
    compared.explain()
    assert ", 5010), REPARTITION_BY_NUM" in capsys.readouterr().out
