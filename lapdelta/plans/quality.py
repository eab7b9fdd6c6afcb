"""Data-quality checks over the built tables and the report that gates publishing.

Every check returns its offending rows; an empty result is a pass. Checks aggregate
per session before anything is shuffled, so a check over the telemetry moves one
row per session and column rather than the samples themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapdelta.functions.columns import as_int, natural_key, staged_session
from lapdelta.plans.built import BuiltTables, built_from_root, materialized_from_root
from lapdelta.plans.laps import session_list, stage_laps
from lapdelta.schemas import DRIVER_KEY, SESSION, SESSION_RAW
from lapdelta.sources.tables import RawTables

SECTOR_TOLERANCE_SECONDS = 0.05
FINISH_TOLERANCE_SECONDS = 0.01

# Columns that must never be null, per built table.
NOT_NULL_COLUMNS = {
    "stage_laps": ["lap_id", "driver_code", "lap_number", "season"],
    "stage_telemetry": ["telemetry_sample_id", "driver_code", "distance_m", "elapsed_seconds"],
    "resample_to_grid": ["driver_code", "grid_index", "grid_relative_position", "elapsed_seconds_at_grid"],
    "delta_to_pole": ["driver_code", "grid_index", "delta_to_pole_seconds"],
    "driver_dimension": ["driver_code", "team"],
    "segment_gap_fact": [
        "gap_id",
        "driver_code",
        "segment_start_m",
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "team",
    ],
}

# Identifying key of each built table; several columns are joined with '-'.
UNIQUE_KEYS = {
    "stage_laps": ["lap_id"],
    "stage_telemetry": ["telemetry_sample_id"],
    "resample_to_grid": [*SESSION, "driver_code", "grid_index"],
    "delta_to_pole": [*SESSION, "driver_code", "grid_index"],
    "driver_dimension": [*SESSION, "driver_code"],
    "segment_gap_fact": ["gap_id"],
}


def _sample_prefix() -> Column:
    """What the ids of a lap's telemetry samples start with."""
    return natural_key(*SESSION_RAW, "Driver", as_int("LapNumber"))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per session and column, the number of rows where the column is null; zeros left out."""
    counted = df.groupBy(*SESSION).agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    return _failing_cells(counted, table_name, columns)


def sample_null_counts(counts: DataFrame, table_name: str = "stage_telemetry") -> DataFrame:
    """``null_counts`` of staged telemetry, from its counts per lap.

    Keys are the same for all samples of a lap, so a null there counts for each of them.
    """
    missing = {
        "telemetry_sample_id": F.when(_sample_prefix().isNull(), F.col("samples")),
        "driver_code": F.when(F.col("Driver").isNull(), F.col("samples")),
        "distance_m": F.col("without_distance"),
        "elapsed_seconds": F.col("without_time"),
    }
    columns = NOT_NULL_COLUMNS[table_name]
    sums = [F.sum(F.coalesce(missing[c], F.lit(0))).alias(f"_n{i}") for i, c in enumerate(columns)]
    return _failing_cells(counts.groupBy(*staged_session()).agg(*sums), table_name, columns)


def _failing_cells(counted: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """A row per session and column with a count above zero."""
    cells = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("failing_rows")) for i, c in enumerate(columns)]
        )
    )
    return (
        counted.select(*SESSION, cells.alias("_cell"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("_cell.column_name").alias("column_name"),
            *SESSION,
            F.col("_cell.failing_rows").cast("long").alias("failing_rows"),
        )
        .where(F.col("failing_rows") > 0)
    )


def build_not_null_check(built: BuiltTables) -> DataFrame:
    out = None
    for name, cols in NOT_NULL_COLUMNS.items():
        part = sample_null_counts(built.sample_counts) if name == "stage_telemetry" else null_counts(getattr(built, name), name, cols)
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in the key and measure columns of every built table, per table, column and session."""
    return build_not_null_check(materialized_from_root(spark, root))


def repeated_keys(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Values of ``key`` that occur more than once; rows with a null key part are skipped."""
    present = df
    for c in key:
        present = present.where(F.col(c).isNotNull())
    key_value = F.col(key[0]).cast("string") if len(key) == 1 else natural_key(*key)
    return (
        present.groupBy(key_value.alias("key_value"), *SESSION)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), *SESSION, "key_value", "occurrences")
    )


def repeated_sample_ids(counts: DataFrame, table_name: str = "stage_telemetry") -> DataFrame:
    """Repeated ``telemetry_sample_id`` values of staged telemetry, from its counts per lap.

    An id is its lap's prefix and the sample's number, which counts 1..n within a lap. It is repeated only if
    several laps have the same prefix, and then once for each of them that has as many samples.
    """
    prefix = _sample_prefix()
    laps = counts.where(prefix.isNotNull()).groupBy(prefix.alias("prefix"), *staged_session())
    shared = laps.agg(F.sort_array(F.collect_list("samples"), asc=False).alias("sizes")).where(F.size("sizes") > 1)
    numbers = shared.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), F.col("sizes")[1])))
    return numbers.select(
        F.lit(table_name).alias("table_name"),
        *SESSION,
        natural_key("prefix", "number").alias("key_value"),
        F.size(F.filter("sizes", lambda n: n >= F.col("number"))).cast("long").alias("occurrences"),
    )


def build_unique_check(built: BuiltTables) -> DataFrame:
    out = None
    for name, key in UNIQUE_KEYS.items():
        if name == "stage_telemetry":
            part = repeated_sample_ids(built.sample_counts)
        else:
            part = repeated_keys(getattr(built, name), name, key)
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of each built table's identifying key, per session."""
    return build_unique_check(materialized_from_root(spark, root))


def build_relationship_check(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows whose driver has no row in the same session's driver dimension."""
    return (
        fact.where(F.col("driver_code").isNotNull())
        .join(dimension.select(*DRIVER_KEY), DRIVER_KEY, "left_anti")
        .select("gap_id", *SESSION, "driver_code")
    )


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose driver is missing from the driver dimension of the same session."""
    b = built_from_root(spark, root)
    return build_relationship_check(b.segment_gap_fact, b.driver_dimension)


def build_sector_sum_check(staged_laps: DataFrame, tolerance: float = SECTOR_TOLERANCE_SECONDS) -> DataFrame:
    """Laps with all three sectors whose sum differs from the lap time by more than ``tolerance``."""
    s = F.col("sector1_seconds") + F.col("sector2_seconds") + F.col("sector3_seconds")
    checked = staged_laps.where(
        F.col("lap_time_seconds").isNotNull()
        & F.col("sector1_seconds").isNotNull()
        & F.col("sector2_seconds").isNotNull()
        & F.col("sector3_seconds").isNotNull()
    )
    return (
        checked.withColumn("sector_sum_seconds", s)
        .withColumn("difference_seconds", F.col("sector_sum_seconds") - F.col("lap_time_seconds"))
        .where(F.abs("difference_seconds") > tolerance)
        .select(
            "lap_id",
            *SESSION,
            "driver_code",
            "lap_number",
            "lap_time_seconds",
            "sector_sum_seconds",
            "difference_seconds",
        )
    )


def check_sector_sum(spark: SparkSession, root: str) -> DataFrame:
    """Timed laps whose three sector times differ from the lap time by more than 0.05 s."""
    return build_sector_sum_check(stage_laps(spark, root))


def build_final_delta_check(
    final: DataFrame, best_times: DataFrame, pole_times: DataFrame, tolerance: float = FINISH_TOLERANCE_SECONDS
) -> DataFrame:
    """Drivers whose interpolated finish-line gap differs from the timed gap by more than ``tolerance``."""
    return (
        final.join(best_times, DRIVER_KEY)
        .join(pole_times, SESSION)
        .withColumn("official_gap_seconds", F.col("lap_time_seconds") - F.col("pole_lap_time_seconds"))
        .withColumn("difference_seconds", F.col("interpolated_gap_seconds") - F.col("official_gap_seconds"))
        .where(F.abs("difference_seconds") > tolerance)
        .select(*DRIVER_KEY, "interpolated_gap_seconds", "official_gap_seconds", "difference_seconds")
    )


def check_final_delta(spark: SparkSession, root: str) -> DataFrame:
    """Drivers whose finish-line gap to the pole driver disagrees with the timed gap."""
    b = built_from_root(spark, root)
    return build_final_delta_check(b.final_delta, b.best_lap_time, b.pole_time)


def build_single_session_check(raw_laps: DataFrame) -> DataFrame:
    """One row with the number of distinct sessions when it exceeds one."""
    return (
        raw_laps.select(*SESSION_RAW)
        .distinct()
        .agg(F.count("*").alias("session_count"))
        .where(F.col("session_count") > 1)
    )


def check_single_session(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in guard for single-session builds: the session count when above one."""
    return build_single_session_check(RawTables(spark, root).laps())


def build_session_catalog_check(raw_laps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sessions found in exactly one of the laps and the session catalog."""
    seen = raw_laps.select(*SESSION_RAW).distinct().withColumn("_in_laps", F.lit(True))
    listed = catalog.select(*SESSION_RAW, "session_key").withColumn("_in_catalog", F.lit(True))
    both = seen.join(listed, SESSION_RAW, "full_outer")
    return (
        both.where(F.col("_in_laps").isNull() | F.col("_in_catalog").isNull())
        .select(
            *staged_session(),
            F.when(F.col("_in_catalog").isNull(), F.lit("no_catalog_entry"))
            .otherwise(F.lit("no_laps"))
            .alias("problem"),
            F.col("session_key"),
        )
    )


def check_session_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with laps but no catalog entry, and catalog sessions without laps."""
    t = RawTables(spark, root)
    return build_session_catalog_check(t.laps(), t.sessions())


GATING_CHECKS = ["check_not_null", "check_unique", "check_relationship", "check_sector_sum", "check_final_delta"]


def check_results(built: BuiltTables) -> dict[str, DataFrame]:
    """The failing rows of every gating check, by check name."""
    return {
        "check_not_null": build_not_null_check(built),
        "check_unique": build_unique_check(built),
        "check_relationship": build_relationship_check(built.segment_gap_fact, built.driver_dimension),
        "check_sector_sum": build_sector_sum_check(built.stage_laps),
        "check_final_delta": build_final_delta_check(built.final_delta, built.best_lap_time, built.pole_time),
    }


def build_quality_report(built: BuiltTables, results: dict[str, DataFrame] | None = None) -> DataFrame:
    """Failures per check and session for every session in the raw laps, passing ones included."""
    results = check_results(built) if results is None else results
    sessions = session_list(built.raw_laps)
    out = None
    for name in GATING_CHECKS:
        rows = results[name]
        present = rows
        for c in SESSION:
            present = present.where(F.col(c).isNotNull())
        weight = F.col("failing_rows") if name == "check_not_null" else F.lit(1)
        counts = present.groupBy(*SESSION).agg(F.sum(weight).cast("long").alias("failures"))
        part = sessions.join(counts, SESSION, "left").select(
            F.lit(name).alias("check_name"),
            *SESSION,
            F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        )
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures per check and session over all built tables (each built once, then checked)."""
    return build_quality_report(materialized_from_root(spark, root))
