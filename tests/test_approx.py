"""Approximate jobs against exact brute-force figures on the bundled tables."""

import math

import duckdb
import pytest

from lapdelta.plans import approx
from lapdelta.plans.gaps import segment_gap_fact


def _con(root):
    con = duckdb.connect()
    for t in ("lap_times", "car_telemetry", "timing_sessions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_drivers_within_bound(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = dict(
        ((s, y), (d, n))
        for s, y, d, n in _con(root)
        .sql("SELECT series, season, count(DISTINCT Driver), count(*) FROM lap_times GROUP BY ALL")
        .fetchall()
    )
    got = approx.approx_distinct_drivers(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        d, n = exact[(r.series, r.season)]
        assert abs(r.distinct_drivers - d) <= max(0.05 * d, 1)
        assert r.laps_rows == n


def _rank_ok(values, q, value, tol):
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < value) + 1
    hi = sum(1 for v in values if v <= value)
    return value in values and lo - tol * n <= target <= hi + tol * n


def test_speed_quantiles_within_rank_bound(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = _con(root).sql(
        "SELECT s.circuit_id, t.Speed FROM car_telemetry t JOIN timing_sessions s USING (series, season, round, session) "
        "WHERE t.Speed IS NOT NULL AND NOT isnan(t.Speed)"
    ).fetchall()
    by = {}
    for c, v in rows:
        by.setdefault(c, []).append(v)
    got = approx.approx_speed_quantiles(spark, root).collect()
    assert len(got) == 3 * len(by)
    for r in got:
        values = sorted(by[r.circuit_id])
        assert r.samples == len(values)
        assert _rank_ok(values, r.quantile, r.speed_kph, 0.01)


def test_segment_change_quantiles_within_rank_bound(spark, data_root):
    root = f"{data_root}/sf0.01"
    fact = segment_gap_fact(spark, root).select("series", "season", "delta_change_seconds").collect()
    by = {}
    for s, y, v in fact:
        by.setdefault((s, y), []).append(v)
    for r in approx.approx_segment_change_quantiles(spark, root).collect():
        values = sorted(by[(r.series, r.season)])
        assert r.rows == len(values)
        assert _rank_ok(values, r.quantile, r.change_seconds, 0.01)


def test_heavy_hitters_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    counts = dict(_con(root).sql("SELECT Driver, count(*) FROM car_telemetry GROUP BY ALL").fetchall())
    n = sum(counts.values())
    got = {r.driver_code: r for r in approx.heavy_hitter_drivers(spark, root).collect()}
    for d, c in counts.items():
        if c >= 0.05 * n:
            assert d in got
        if c < 0.04 * n:
            assert d not in got
    for d, r in got.items():
        assert abs(r.estimated_samples - counts[d]) <= 0.01 * n
        assert abs(r.estimated_share - r.estimated_samples / n) < 1e-12


def test_sampled_speed_is_repeatable_and_close(spark, data_root):
    root = f"{data_root}/sf0.1"
    first = sorted(tuple(r) for r in approx.sampled_session_speed(spark, root).collect())
    again = sorted(tuple(r) for r in approx.sampled_session_speed(spark, root).collect())
    assert first == again
    exact = {
        (s, y, int(r), ses): (n, v)
        for s, y, r, ses, n, v in _con(root)
        .sql(
            "SELECT series, season, round, session, count(*), avg(CASE WHEN isnan(Speed) THEN NULL ELSE Speed END) "
            "FROM car_telemetry GROUP BY ALL"
        )
        .fetchall()
    }
    for r in first:
        n, v = exact[r[:4]]
        # Sessions here hold far fewer than 50,000 rows, so only a loose bound applies.
        assert abs(r[4] - n) <= 0.35 * n
        assert abs(r[5] - v) <= 0.1 * v
