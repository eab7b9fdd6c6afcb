"""Writers and builds: landed tables, merges, CSV export and publishing, on the bundled tables."""

import pytest
from pyspark.sql import functions as F

from lapdelta.plans import build, reports
from lapdelta.plans.gaps import segment_gap_fact
from lapdelta.sources.sinks import read_sessions
from lapdelta.sources.workspace import fresh_dir
from tests.compare import assert_same_rows


def _rows(df):
    """Rows as comparable text tuples (None and NaN included), in a fixed order."""
    return sorted(tuple(repr(v) for v in r) for r in df.select(sorted(df.columns)).collect())


def test_export_csv_round_trip(spark, sf001):
    fact = segment_gap_fact(spark, sf001).collect()
    back = reports.export_gap_csv(spark, sf001).collect()
    assert len(back) == len(fact)
    by_key = {(r.series, r.season, r.round_number, r.session_name, r.driver_code, str(r.segment_start_m)): r for r in back}
    for f in fact:
        b = by_key[(f.series, f.season, f.round_number, f.session_name, f.driver_code, str(f.segment_start_m))]
        assert b.segment_end_m == str(f.segment_end_m)
        assert abs(float(b.delta_change_seconds) - f.delta_change_seconds) <= 0.00005 + 1e-12
        assert len(b.delta_change_seconds.split(".")[1]) == 4
        assert abs(float(b.cumulative_delta_seconds) - f.cumulative_delta_seconds) <= 0.00005 + 1e-12
        if f.min_speed_kph is None:
            assert b.min_speed_kph == ""
        else:
            assert len(b.min_speed_kph.split(".")[1]) == 1


def test_driver_gap_report_rejects_unknown_code(spark, sf001):
    with pytest.raises(reports.UnknownDriverError, match="ZZZ9"):
        reports.driver_gap_report(spark, sf001, "zzz9")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_publishes_only_passing_sessions(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    target = fresh_dir(spark, "test-build")
    summary = build.build_gap_marts(spark, root, target).collect()
    fact = segment_gap_fact(spark, root)
    published = [r for r in summary if r.published]
    published_rows = read_sessions(spark, f"{target}/marts/segment_gap_fact").count() if published else 0
    assert published_rows == sum(r.fact_rows for r in published)
    for r in summary:
        n = fact.where(
            (F.col("round_number") == r.round_number) & (F.col("session_name") == r.session_name)
        ).count()
        assert n == r.fact_rows
        assert r.published == (r.failed_checks == 0)
    # A rerun rewrites the same partitions: nothing is duplicated.
    build.build_gap_marts(spark, root, target).collect()
    if published:
        assert read_sessions(spark, f"{target}/marts/segment_gap_fact").count() == published_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_summary_matches_sql(spark, data_root, folder):
    from lapdelta.plans.reports_sql import BUILD_GAP_MARTS_SQL

    root = f"{data_root}/{folder}"
    assert_same_rows(build.build_gap_marts(spark, root), root, BUILD_GAP_MARTS_SQL)
