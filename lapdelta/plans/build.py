"""The whole build: land, stage, resample, compare, check, and publish passing sessions.

Every table is written partitioned by session, and
each step reads the previous step's written table back, so a rerun after a stop
replaces the same sessions with the same rows and never duplicates any. Quality
checks run on the written tables; only sessions whose checks all pass have their
fact and dimension rows published to the marts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapdelta.plans.built import BuiltTables
from lapdelta.plans.gaps import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    best_lap_keys,
    build_delta,
    build_final_delta,
    build_segment_fact,
    driver_lap_figures,
    resample_best_laps,
    session_poles,
)
from lapdelta.plans.landing import (
    LandedLaps,
    read_best_lap_telemetry,
    read_landed,
    write_best_lap_telemetry,
    write_landed_laps,
)
from lapdelta.plans.laps import (
    build_best_lap_times,
    build_driver_dimension,
    build_pole_times,
    build_staged_laps,
    session_list,
)
from lapdelta.plans.quality import GATING_CHECKS, build_quality_report, check_results
from lapdelta.plans.telemetry import count_distinct_samples, distinct_samples, of_best_laps, stage_samples
from lapdelta.schemas import LAP_COLUMNS, LAP_KEY_RAW, SESSION, SESSION_RAW
from lapdelta.sources.sinks import read_sessions, session_keys, write_sessions
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import fresh_dir, stash


@dataclass(frozen=True)
class BuildFolders:
    """Where one build keeps its landed, staged, intermediate, report and mart tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _replace(df: DataFrame, path: str, sessions: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Replace ``sessions`` of the table at ``path`` by ``df``, which has no others, and read only these back."""
    write_sessions(df, path, SESSION, sort_cols, sessions, all_listed=True)
    return read_sessions(df.sparkSession, path).join(sessions, SESSION, "left_semi").select(*df.columns)


def build_marts(
    spark: SparkSession, raw_laps: DataFrame, raw_telemetry: DataFrame, folders: BuildFolders
) -> DataFrame:
    """Run the whole build for every session in ``raw_laps`` and return a per-session summary.

    Columns: session, ``fact_rows``, ``dimension_rows``, ``failed_checks`` and
    ``published``. Fact and dimension rows of passing sessions replace those sessions
    in ``marts/``; other sessions there stay untouched, also those that now fail a check.

    The telemetry is shuffled and sorted once: its distinct, numbered samples are written to the work folder, from
    which the best-lap traces, the staged samples and the counts for the checks are taken. They lie there session
    by session, so the staged samples go straight to the folders of their sessions.
    """
    landed = LandedLaps(folders.path("landed"))
    write_landed_laps(raw_laps, landed)
    raw_sessions = session_keys(raw_laps, SESSION_RAW)
    sessions = session_keys(session_list(raw_laps), SESSION)
    laps = read_landed(spark, landed).join(raw_sessions, SESSION_RAW, "left_semi").select(*LAP_COLUMNS)

    trace_path = folders.path("landed/best_lap_telemetry")
    samples = stash(distinct_samples(raw_telemetry.repartition(*SESSION_RAW)), "distinct-samples")
    write_best_lap_telemetry(of_best_laps(laps, samples), trace_path, raw_sessions)
    traces = read_best_lap_telemetry(spark, trace_path).join(raw_sessions, SESSION_RAW, "left_semi")

    figures = stash(driver_lap_figures(laps), "lap-figures")
    best = distinct_samples(traces.join(best_lap_keys(figures), LAP_KEY_RAW, "left_semi"))

    def staged(name: str, df: DataFrame, *order: str) -> DataFrame:
        return _replace(df, folders.path(f"staged/{name}"), sessions, order)

    stage_laps = staged("stage_laps", build_staged_laps(laps))
    write_sessions(stage_samples(samples), folders.path("staged/stage_telemetry"), SESSION, replaced=sessions, clustered=True)
    grid = staged("resample_to_grid", resample_best_laps(best), "driver_code", "grid_index")
    delta = build_delta(grid.repartition(*SESSION), session_poles(figures))
    delta = staged("delta_to_pole", delta, "driver_code", "grid_index")
    written = {
        name: _replace(df, folders.path(f"build/{name}"), sessions)
        for name, df in {
            "segment_gap_fact": build_segment_fact(delta, figures),
            "driver_dimension": build_driver_dimension(laps),
        }.items()
    }

    built = BuiltTables(
        raw_laps=raw_laps,
        laps=laps,
        stage_laps=stage_laps,
        sample_counts=stash(count_distinct_samples(samples), "sample-counts"),
        resample_to_grid=grid,
        delta_to_pole=delta,
        driver_dimension=written["driver_dimension"],
        segment_gap_fact=written["segment_gap_fact"],
        final_delta=build_final_delta(delta),
        best_lap_time=build_best_lap_times(laps),
        pole_time=build_pole_times(laps),
    )
    report = _replace(build_quality_report(built, check_results(built)), folders.path("reports/quality_report"), sessions)

    outcome = report.groupBy(*SESSION).agg(F.count_if(~F.col("passed")).cast("long").alias("failed_checks"))
    passing = outcome.where(F.col("failed_checks") == 0).select(*SESSION)
    for name in ("segment_gap_fact", "driver_dimension"):
        published = written[name].join(passing, SESSION, "left_semi")
        write_sessions(published, folders.path(f"marts/{name}"), SESSION, replaced=passing, all_listed=True)

    fact_rows = written["segment_gap_fact"].groupBy(*SESSION).agg(F.count("*").alias("fact_rows"))
    dim_rows = written["driver_dimension"].groupBy(*SESSION).agg(F.count("*").alias("dimension_rows"))
    return (
        session_list(raw_laps)
        .join(fact_rows, SESSION, "left")
        .join(dim_rows, SESSION, "left")
        .join(outcome, SESSION, "left")
        .select(
            *SESSION,
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce("dimension_rows", F.lit(0)).cast("long").alias("dimension_rows"),
            F.coalesce("failed_checks", F.lit(len(GATING_CHECKS))).cast("long").alias("failed_checks"),
        )
        .withColumn("published", F.col("failed_checks") == 0)
    )


def build_gap_marts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole build over every session; returns the per-session publish summary."""
    t = RawTables(spark, root)
    folders = BuildFolders(target or fresh_dir(spark, "gap-build"))
    return build_marts(spark, t.laps(), t.telemetry(), folders)


STATE_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("built_through", T.TimestampNTZType()),
    ]
)


def latest_deliveries(raw_laps: DataFrame, raw_telemetry: DataFrame) -> DataFrame:
    """Per session, the newest ``ingested_at`` over both raw tables (aggregated map-side)."""
    a = raw_laps.groupBy(*SESSION_RAW).agg(F.max("ingested_at").alias("_t"))
    b = raw_telemetry.groupBy(*SESSION_RAW).agg(F.max("ingested_at").alias("_t"))
    return a.unionByName(b).groupBy(*SESSION_RAW).agg(F.max("_t").alias("seen_through"))


def refresh_stale_sessions(
    spark: SparkSession, raw_laps: DataFrame, raw_telemetry: DataFrame, folders: BuildFolders
) -> DataFrame:
    """Rebuild only sessions with rows newer than their last successful build.

    A per-session record of the newest delivery each build saw is kept in
    ``state/``; it is written only after the session's marts are, so a run stopped at
    any point redoes unfinished sessions on the next run. Returns the built fact of all
    sessions; the marts hold those of them that pass every check.
    """
    state_path = folders.path("state")
    state = read_sessions(spark, state_path, schema=STATE_SCHEMA)
    stale = stash(
        latest_deliveries(raw_laps, raw_telemetry)
        .join(state, SESSION_RAW, "left")
        .where(F.col("built_through").isNull() | (F.col("seen_through") > F.col("built_through")))
        .select(*SESSION_RAW, "seen_through"),
        "stale-sessions",
    )
    if not stale.isEmpty():
        keys = session_keys(stale, SESSION_RAW)
        build_marts(
            spark,
            raw_laps.join(keys, SESSION_RAW, "left_semi"),
            raw_telemetry.join(keys, SESSION_RAW, "left_semi"),
            folders,
        )
        built = stale.withColumnRenamed("seen_through", "built_through")
        write_sessions(built, state_path, SESSION_RAW, replaced=stale, all_listed=True)
    return read_built_fact(spark, folders)


def read_built_fact(spark: SparkSession, folders: BuildFolders) -> DataFrame:
    """The segment fact of every session built so far in a build folder."""
    return read_sessions(spark, folders.path("build/segment_gap_fact"), FACT_COLUMNS, FACT_SCHEMA)

