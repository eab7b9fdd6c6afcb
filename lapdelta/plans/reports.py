"""Reports over the segment fact: one driver's gaps, summaries, extremes, labels and CSV files.

All reports run for every driver and session at once; none collects rows to the
driver program. Windows partition by driver and session, which hold a few dozen
segments each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.formatting import fixed_decimals
from lapdelta.plans.gaps import segment_gaps
from lapdelta.plans.laps import session_list
from lapdelta.schemas import DRIVER_KEY, SESSION
from lapdelta.sources.sinks import read_sessions, write_sessions
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import fresh_dir, stash


class UnknownDriverError(ValueError):
    """Raised when a requested driver code matches no row."""


def build_driver_gap_report(fact: DataFrame, driver_code: str) -> DataFrame:
    """One driver's segments in every session they drove, in session and track order.

    The code is upper-cased and otherwise matched as given. A code that matches no
    fact row raises :class:`UnknownDriverError`. The driver's rows are written once, so that
    looking for them and returning them takes one pass.
    """
    code = driver_code.upper()
    own = fact.where(F.col("driver_code") == F.lit(code)).select(
        *DRIVER_KEY,
        "segment_start_m",
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "min_speed_kph",
    )
    rows = stash(own, "driver-gaps")
    if rows.isEmpty():
        raise UnknownDriverError(f"no segment rows for driver code {code!r}")
    return rows.orderBy(*SESSION, "segment_start_m")


def most_traced_driver(fact: DataFrame) -> str:
    """The driver code with the most fact rows (smallest code on a tie)."""
    top = (
        fact.groupBy("driver_code")
        .agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), F.col("driver_code"))
        .select("driver_code")
        .take(1)
    )
    if not top:
        raise UnknownDriverError("the segment fact has no rows")
    return top[0][0]


def driver_gap_report(spark: SparkSession, root: str, driver_code: str | None = None) -> DataFrame:
    """Segment gaps of one driver (by default the one with the most segments) in track order."""
    fact = segment_gaps(spark, root)
    if driver_code is None:
        fact = stash(fact, "segment-gaps")
        driver_code = most_traced_driver(fact)
    return build_driver_gap_report(fact, driver_code)


def build_driver_summary(fact: DataFrame) -> DataFrame:
    """Per driver and session: team, best lap, total gap, pole sitter's code and segment count."""
    per_driver = fact.groupBy(*DRIVER_KEY).agg(
        F.min("team").alias("team"),
        F.min("lap_time_seconds").alias("lap_time_seconds"),
        F.min("total_gap_seconds").alias("total_gap_seconds"),
        F.count("*").alias("segments"),
    )
    poles = (
        fact.where(F.col("is_pole_sitter"))
        .groupBy(*SESSION)
        .agg(F.min("driver_code").alias("pole_sitter_code"))
    )
    return per_driver.join(poles, SESSION, "left").select(
        *DRIVER_KEY, "team", "lap_time_seconds", "total_gap_seconds", "pole_sitter_code", "segments"
    )


def driver_summary(spark: SparkSession, root: str) -> DataFrame:
    """Team, best lap, total gap to pole and pole sitter of every driver and session."""
    return build_driver_summary(segment_gaps(spark, root))


def build_extreme_segments(fact: DataFrame) -> DataFrame:
    """The two segments with the largest change, the one with the smallest, and the largest |change|.

    Among equal changes the lower segment start wins. A driver with one segment has
    no ``largest_2``.
    """
    down = Window.partitionBy(*DRIVER_KEY).orderBy(F.col("delta_change_seconds").desc(), "segment_start_m")
    up = Window.partitionBy(*DRIVER_KEY).orderBy(F.col("delta_change_seconds").asc(), "segment_start_m")
    whole = Window.partitionBy(*DRIVER_KEY)
    ranked = (
        fact.withColumn("_down", F.row_number().over(down))
        .withColumn("_up", F.row_number().over(up))
        .withColumn("max_abs_change_seconds", F.max(F.abs("delta_change_seconds")).over(whole))
    )
    kinds = F.array(
        F.when(F.col("_down") == 1, F.lit("largest_1")),
        F.when(F.col("_down") == 2, F.lit("largest_2")),
        F.when(F.col("_up") == 1, F.lit("smallest")),
    )
    return (
        ranked.where((F.col("_down") <= 2) | (F.col("_up") == 1))
        .withColumn("kind", F.explode(kinds))
        .where(F.col("kind").isNotNull())
        .select(
            *DRIVER_KEY, "kind", "segment_start_m", "delta_change_seconds", "min_speed_kph", "max_abs_change_seconds"
        )
    )


def extreme_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and session the biggest losses, the biggest gain and the largest swing."""
    return build_extreme_segments(segment_gaps(spark, root))


def label_segments(fact: DataFrame) -> DataFrame:
    """'loss' when the segment's change is above 0, else 'gain'."""
    return fact.select(
        *DRIVER_KEY,
        "segment_start_m",
        "delta_change_seconds",
        F.when(F.col("delta_change_seconds") > 0, F.lit("loss")).otherwise(F.lit("gain")).alias("label"),
    )


def segment_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's segments labelled as a gain or a loss against the pole driver."""
    return label_segments(segment_gaps(spark, root))


CSV_PARTITIONS = [*SESSION, "driver_code"]
CSV_COLUMNS = ["segment_start_m", "segment_end_m", "delta_change_seconds", "cumulative_delta_seconds", "min_speed_kph"]


def write_gap_csv(fact: DataFrame, path: str, sessions: DataFrame | None = None) -> None:
    """Write each driver's segments as CSV with a header, one folder per session and driver.

    Changes carry 4 decimals and minimum speed 1 (empty when null); rows are in
    segment order within each file. Rewriting a session replaces all its drivers' files, and
    ``sessions`` lists more to replace.
    """
    out = fact.select(
        *CSV_PARTITIONS,
        F.col("segment_start_m").cast("string").alias("segment_start_m"),
        F.col("segment_end_m").cast("string").alias("segment_end_m"),
        fixed_decimals("delta_change_seconds", 4).alias("delta_change_seconds"),
        fixed_decimals("cumulative_delta_seconds", 4).alias("cumulative_delta_seconds"),
        F.coalesce(fixed_decimals("min_speed_kph", 1), F.lit("")).alias("min_speed_kph"),
    )
    in_order = [F.col("segment_start_m").cast("int")]
    write_sessions(out, path, SESSION, in_order, sessions, inner_cols=["driver_code"], file_format="csv")


def read_gap_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV folder back as text; session and driver come from the folder path."""
    df = read_sessions(spark, path)
    return df.select(
        *CSV_PARTITIONS,
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c == "min_speed_kph" else F.col(c) for c in CSV_COLUMNS],
    )


def export_gap_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every driver's segments as CSV files and return the rows read back."""
    target = path or fresh_dir(spark, "gap-csv")
    write_gap_csv(segment_gaps(spark, root), target, session_list(RawTables(spark, root).laps()))
    return read_gap_csv(spark, target)
