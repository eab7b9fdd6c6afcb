"""Generic operators against brute-force versions on small inputs built here (all made up)."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapdelta.operators.asof import asof_backward
from lapdelta.operators.components import connected_components
from lapdelta.operators.frequent import join_by_frequency
from lapdelta.operators.latest import latest_per_key
from lapdelta.operators.ordered import number_distinct_rows
from lapdelta.operators.resample import resample_on_grid
from lapdelta.operators.runs import held_values, run_ids
from lapdelta.plans import quality
from lapdelta.plans.telemetry import build_staged_telemetry, count_samples
from tests.rows import sample_rows


def test_latest_per_key_repeats_corrections_and_ambiguity(spark):
    nan = float("nan")
    rows = [
        # key 1: exact repeat of the newest delivery counts once
        (1, 10, "a", 1.0),
        (1, 10, "a", 1.0),
        (1, 5, "old", 0.0),
        # key 2: a later correction wins
        (2, 1, "x", 2.0),
        (2, 9, "y", 3.0),
        # key 3: newest deliveries disagree -> quarantined
        (3, 7, "p", 1.0),
        (3, 7, "q", 1.0),
        (3, 2, "p", 1.0),
        # key 4: NaN repeats are equal
        (4, 3, None, nan),
        (4, 3, None, nan),
    ]
    df = spark.createDataFrame(rows, "k int, at int, s string, v double")
    out = latest_per_key(df, ["k"], "at")
    cur = {r.k: (r.at, r.s) for r in out.current.collect()}
    assert cur == {1: (10, "a"), 2: (9, "y"), 4: (3, None)}
    q = out.quarantine.collect()
    assert sorted((r.k, r.at, r.latest) for r in q) == [(3, 2, False), (3, 7, True), (3, 7, True)]


def test_number_distinct_rows_drops_repeats_and_numbers_in_order(spark):
    rows = [("L", 2.0, 5.0, 1), ("L", 1.0, 3.0, 1), ("L", 2.0, 5.0, 1), ("L", 1.0, 3.0, 2), ("M", 0.5, 1.0, None)]
    df = spark.createDataFrame(rows, "g string, t double, d double, x int")
    out = number_distinct_rows(df, ["g"], ["t", "d"], ["t", "d", "x"], "i").orderBy("g", "i").collect()
    assert [(r.g, r.t, r.x, r.i) for r in out] == [("L", 1.0, 1, 1), ("L", 1.0, 2, 2), ("L", 2.0, 1, 3), ("M", 0.5, None, 1)]


def brute_resample(samples, n):
    """Grid resampling by direct search, the definition the operator must meet."""
    samples = [s for s in samples if s[0] is not None and s[1] is not None]
    order = sorted(range(len(samples)), key=lambda i: (samples[i][1], samples[i][0], samples[i][2]))
    seq = [samples[i] for i in order]
    if not seq:
        return {}
    length = max(s[0] for s in seq)
    if not length > 0:
        return {}
    p = [s[0] / length for s in seq]
    out = {}
    for k in range(n + 1):
        g = k / float(n)
        best = None
        for j, pj in enumerate(p):
            if pj <= g and (best is None or (pj, j) > (p[best], best)):
                best = j
        if best is None:
            continue
        t0, p0 = seq[best][1], p[best]
        if best + 1 == len(seq):
            e = t0
        else:
            t1, p1 = seq[best + 1][1], p[best + 1]
            if p1 == p0:
                continue
            e = t0 + (t1 - t0) * ((g - p0) / (p1 - p0))
        out[k] = (e, seq[best][2])
    return out


sample = st.tuples(
    st.integers(min_value=-5, max_value=60).map(float),
    st.integers(min_value=0, max_value=40).map(lambda x: x / 4.0),
    st.integers(min_value=0, max_value=300).map(float),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sample, min_size=1, max_size=12))
def test_resample_matches_direct_search(spark, samples):
    n = 20
    df = spark.createDataFrame([("T", *s) for s in samples], "trace string, Distance double, Time_seconds double, Speed double")
    got = resample_on_grid(df, ["trace"], ["Time_seconds", "Distance", "Speed"], "Distance", "Time_seconds", ["Speed"], n)
    actual = {r.grid_index: (r.elapsed_at_grid, r.Speed) for r in got.collect()}
    expected = brute_resample(samples, n)
    assert set(actual) == set(expected)
    for k, (e, v) in expected.items():
        assert math.isclose(actual[k][0], e, rel_tol=1e-12, abs_tol=1e-12)
        assert actual[k][1] == v


def test_resample_matches_numpy_on_a_dense_trace(spark):
    rng = np.random.default_rng(3)
    steps = rng.uniform(5, 12, size=600)
    d = np.concatenate([[0.0], np.cumsum(steps)])
    t = np.linspace(0, 80, len(d))
    df = spark.createDataFrame(
        [("T", float(a), float(b), 100.0) for a, b in zip(d, t)], "trace string, Distance double, Time_seconds double, Speed double"
    )
    got = resample_on_grid(df, ["trace"], ["Time_seconds"], "Distance", "Time_seconds", ["Speed"], 500)
    actual = dict((r.grid_index, r.elapsed_at_grid) for r in got.collect())
    g = np.arange(501) / 500.0
    expected = np.interp(g, d / d.max(), t)
    assert sorted(actual) == list(range(501))
    assert np.allclose([actual[k] for k in range(501)], expected, rtol=0, atol=1e-9)


def test_asof_backward_matches_direct_search(spark):
    left = spark.createDataFrame([("a", 1.0), ("a", 2.5), ("a", 0.1), ("b", 3.0), ("c", 1.0)], "k string, x double")
    right = spark.createDataFrame(
        [("a", 1.0, 10, 1), ("a", 1.0, 11, 2), ("a", 2.0, None, 1), ("b", 5.0, 50, 1), (None, 0.0, 99, 1)],
        "k string, x double, v int, seq int",
    )
    out = asof_backward(left, right, ["k"], "x", ["x", "v"], right_order=["seq"]).collect()
    got = {(r.k, r.x): (r.right_x, r.right_v) for r in out}
    assert got == {
        ("a", 1.0): (1.0, 11),
        ("a", 2.5): (2.0, None),
        ("a", 0.1): (None, None),
        ("b", 3.0): (None, None),
        ("c", 1.0): (None, None),
    }


def test_runs_and_held_values(spark):
    rows = [("L", i, flag, float(i * 10)) for i, flag in enumerate([True, True, None, False, True, True, True, False])]
    df = spark.createDataFrame(rows, "g string, i int, f boolean, d double")
    out = held_values(run_ids(df, ["g"], ["i"], F.col("f"), "run"), ["g"], ["i"], "d", "held").orderBy("i").collect()
    assert [r.run for r in out] == [1, 1, None, None, 2, 2, 2, None]
    assert [r.held for r in out] == [10.0] * 7 + [None]


def test_checks_of_sample_counts_equal_those_of_staged_samples(spark):
    # Made-up samples. Laps 2, 2.25 and 2.5 share the prefix "Test Cup-2025-01-Q-AAA-2"; lap 21 is clean.
    sizes = {2.0: 3, 2.25: 2, 2.5: 1, 21.0: 4, float("nan"): 2}
    samples = [
        {"Driver": "AAA", "LapNumber": lap, "Distance": float(k) if k else None, "Time_seconds": float("nan") if k == 1 else 1.0 * k}
        for lap, size in sizes.items() for k in range(size)
    ]
    raw = sample_rows(spark, samples + samples[:2])
    staged, counts = build_staged_telemetry(raw), count_samples(raw)

    def rows(df):
        return sorted(map(tuple, df.collect()))

    repeats = rows(quality.repeated_sample_ids(counts))
    assert [r[-2:] for r in repeats] == [("Test Cup-2025-01-Q-AAA-2-1", 3), ("Test Cup-2025-01-Q-AAA-2-2", 2)]
    assert repeats == rows(quality.repeated_keys(staged, "stage_telemetry", ["telemetry_sample_id"]))
    nulls = rows(quality.sample_null_counts(counts))
    assert {r[1]: r[-1] for r in nulls} == {"telemetry_sample_id": 2, "distance_m": 5, "elapsed_seconds": 4}
    assert nulls == rows(quality.null_counts(staged, "stage_telemetry", quality.NOT_NULL_COLUMNS["stage_telemetry"]))


def test_common_keys_are_joined_like_any_other(spark):
    rows = [(k % 7 if k % 2 else 0, k) for k in range(200)] + [(99, 500), (99, 501)]
    table = spark.createDataFrame(rows, "key int, value int")
    facts = table.where("key != 99").groupBy("key").agg(F.count("*").alias("n"), F.min("value").alias("least"))
    found = join_by_frequency(table, facts, ["key"], "n", F.col("value"), frequent=2).collect()
    least = {key: min(v for k, v in rows if k == key) for key, _ in rows if key != 99}
    assert sorted(map(tuple, found), key=str) == sorted(((k, v, least.get(k)) for k, v in rows), key=str)


def test_connected_components_of_a_long_chain_and_random_links(spark):
    rng = np.random.default_rng(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *map(tuple, rng.integers(0, 80, (50, 2)).tolist()), (200, 200), (201, None), (100, 101)]
    root = {node: node for link in links if None not in link and link[0] != link[1] for node in link}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {row.node: row.root for row in found.collect()} == root
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
