"""Telemetry jobs: staged samples, best-lap traces, lap lengths and trace checks.

Samples are keyed by their lap ``(session, Driver, LapNumber)``. A lap holds a few
hundred samples whatever the scale, so every window here partitions by the lap key:
one exchange of the telemetry on that key carries de-duplication, numbering and
every per-trace measure, and no task ever holds more than a few laps' samples at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import as_int, nan_to_null, natural_key, staged_session
from lapdelta.operators.dealing import deal_rows
from lapdelta.operators.ordered import number_distinct_rows
from lapdelta.plans.laps import best_laps, current_laps
from lapdelta.schemas import DRIVER_KEY_RAW, LAP_KEY_RAW, SESSION, SESSION_RAW, TELEMETRY_CHANNELS
from lapdelta.sources.tables import RawTables

# Order of samples within a trace: time, then distance, then the remaining channels as
# delivered, so that ties are broken the same way on every run. ``distinct_samples``
# numbers samples in this order; later windows order by that number alone.
TRACE_ORDER = ["sample_index"]
SAMPLE_VALUES = TELEMETRY_CHANNELS
BEST_LAP_TRACE_COLUMNS = [*SESSION_RAW, "Driver", "LapNumber", *TELEMETRY_CHANNELS]


def _ordered(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def distinct_samples(telemetry: DataFrame) -> DataFrame:
    """Samples with resent copies removed, numbered from 1 per lap in trace order.

    Rows equal in every column but ``ingested_at`` count once. ``sample_index`` is the
    sample's number within its lap ordered by time, then distance. ``ingested_at`` is
    dropped.
    """
    return number_distinct_rows(
        telemetry.drop("ingested_at"),
        group=LAP_KEY_RAW,
        order=["Time_seconds", "Distance"],
        compare=SAMPLE_VALUES,
        index_col="sample_index",
    )


def build_staged_telemetry(telemetry: DataFrame) -> DataFrame:
    """Rename and type distinct samples, each with a readable ``telemetry_sample_id``."""
    return stage_samples(distinct_samples(telemetry))


def stage_samples(samples: DataFrame) -> DataFrame:
    """``build_staged_telemetry`` of samples that are distinct and numbered already."""
    return samples.select(
        natural_key(
            "series", "season", "round", "session", "Driver", as_int("LapNumber"), "sample_index"
        ).alias("telemetry_sample_id"),
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        as_int("LapNumber").alias("lap_number"),
        F.col("sample_index"),
        nan_to_null("Distance").alias("distance_m"),
        nan_to_null("Time_seconds").alias("elapsed_seconds"),
        nan_to_null("Speed").alias("speed_kph"),
        nan_to_null("Throttle").alias("throttle_pct"),
        F.col("Brake").alias("is_braking"),
        F.col("nGear").alias("gear"),
        nan_to_null("RPM").alias("rpm"),
        F.col("DRS").alias("drs"),
    )


def count_samples(telemetry: DataFrame) -> DataFrame:
    """Per lap, as delivered: its distinct ``samples``, and how many are ``without_distance`` or ``without_time``."""
    return count_distinct_samples(distinct_samples(telemetry))


def count_distinct_samples(samples: DataFrame) -> DataFrame:
    """``count_samples`` of samples that are distinct already."""
    return samples.groupBy(*LAP_KEY_RAW).agg(
        F.count("*").alias("samples"),
        F.count_if(nan_to_null("Distance").isNull()).alias("without_distance"),
        F.count_if(nan_to_null("Time_seconds").isNull()).alias("without_time"),
    )


def stage_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sample, numbered within its lap in time order, orphans kept."""
    return build_staged_telemetry(RawTables(spark, root).telemetry())


def of_best_laps(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """The rows of ``telemetry`` that belong to a driver's best lap."""
    return telemetry.join(best_laps(laps).select(*LAP_KEY_RAW), LAP_KEY_RAW, "left_semi")


def best_lap_samples(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Raw samples of each driver's best lap, resent copies removed, NaN kept.

    A left-semi join on the lap key keeps only best-lap samples before any per-sample
    work; its exchange on the lap key is the one the trace windows reuse.
    """
    return distinct_samples(of_best_laps(laps, telemetry))


def build_best_lap_telemetry(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Best-lap samples with the session columns, driver, lap and eight channels in order."""
    return best_lap_samples(laps, telemetry).select(*BEST_LAP_TRACE_COLUMNS)


def land_best_lap_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's best-lap telemetry per session, eight channels in fixed order."""
    t = RawTables(spark, root)
    return build_best_lap_telemetry(current_laps(t.laps()), t.telemetry())


def clean_trace(samples: DataFrame) -> DataFrame:
    """Trace rows ready for measuring: NaN as null, rows without distance or time dropped."""
    out = samples
    for c in ("Distance", "Time_seconds", "Speed", "Throttle", "RPM"):
        out = out.withColumn(c, nan_to_null(c))
    return out.where(F.col("Distance").isNotNull() & F.col("Time_seconds").isNotNull())


def best_lap_traces(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Cleaned best-lap traces, one per (session, driver), with ``sample_index``."""
    return clean_trace(best_lap_samples(laps, telemetry))


def measured_traces(samples: DataFrame) -> DataFrame:
    """Cleaned traces with ``measured_m``, the greatest distance over all of a trace's samples.

    A trace's first sample always stays, so that its length is known even if nothing else of it is
    usable. Where that sample isn't clean, it has no distance.
    """
    measured = samples.withColumn("measured_m", F.max(nan_to_null("Distance")).over(Window.partitionBy(*LAP_KEY_RAW)))
    for c in ("Distance", "Time_seconds", "Speed"):
        measured = measured.withColumn(c, nan_to_null(c))
    clean = F.col("Distance").isNotNull() & F.col("Time_seconds").isNotNull()
    return measured.where(clean | (F.col("sample_index") == 1)).withColumn("Distance", F.when(clean, F.col("Distance")))


def build_lap_lengths(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Greatest non-NaN distance of each driver's best-lap trace.

    Resent samples don't change a maximum, so samples are aggregated where they are read
    and one row per lap crosses the network.
    """
    lengths = telemetry.groupBy(*LAP_KEY_RAW).agg(F.max(nan_to_null("Distance")).alias("lap_distance_m"))
    return (
        lengths.where(F.col("lap_distance_m").isNotNull())
        .join(best_laps(laps).select(*LAP_KEY_RAW), LAP_KEY_RAW, "left_semi")
        .select(*staged_session(), F.col("Driver").alias("driver_code"), "lap_distance_m")
    )


def lap_length(spark: SparkSession, root: str) -> DataFrame:
    """Measured length of each driver's best-lap trace per session."""
    t = RawTables(spark, root)
    return build_lap_lengths(current_laps(t.laps()), t.telemetry())


def build_mean_lap_lengths(lengths: DataFrame) -> DataFrame:
    """Mean measured lap length per session, each driver weighted once.

    The sum runs through a fixed-scale decimal so the mean does not depend on the
    order in which partial sums arrive; its last bit can move a segment boundary.
    """
    return lengths.groupBy(*SESSION).agg(
        (
            F.sum(F.col("lap_distance_m").cast("decimal(38,9)")).cast("double") / F.count("*").cast("double")
        ).alias("reference_lap_distance_m"),
        F.count("*").alias("drivers_measured"),
    )


def mean_lap_length(spark: SparkSession, root: str) -> DataFrame:
    """Reference lap length per session: the mean of the drivers' best-lap lengths."""
    t = RawTables(spark, root)
    return build_mean_lap_lengths(build_lap_lengths(current_laps(t.laps()), t.telemetry()))


def cleaned_samples(telemetry: DataFrame, laps: DataFrame | None = None) -> DataFrame:
    """All distinct samples of every trace, NaN as null, rows without distance or time dropped.

    With ``laps``, only the traces of these lap keys. The samples are dealt by driver over tasks of bounded
    size. Windows over a lap can use that, while they would shuffle samples again that are dealt by lap, as
    Spark alters keys that aren't whole numbers (``LapNumber``) before it compares them.
    """
    dealt = deal_rows(telemetry, DRIVER_KEY_RAW, telemetry.count())
    return clean_trace(distinct_samples(dealt if laps is None else dealt.join(laps, LAP_KEY_RAW, "left_semi")))


def build_trace_duration_faults(laps: DataFrame, telemetry: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Timed laps whose trace does not end at the lap time, to within ``tolerance`` seconds.

    The trace end is a per-lap maximum, aggregated map-side before the exchange, so
    only one row per lap crosses the network.
    """
    ends = (
        telemetry.where(nan_to_null("Distance").isNotNull() & nan_to_null("Time_seconds").isNotNull())
        .groupBy(*LAP_KEY_RAW)
        .agg(F.max("Time_seconds").alias("trace_end_seconds"))
    )
    timed = laps.where(F.col("LapTime_seconds").isNotNull() & ~F.isnan("LapTime_seconds"))
    return (
        timed.join(ends, LAP_KEY_RAW)
        .withColumn("difference_seconds", F.col("trace_end_seconds") - F.col("LapTime_seconds"))
        .where(F.abs("difference_seconds") > tolerance)
        .select(
            *staged_session(),
            F.col("Driver").alias("driver_code"),
            as_int("LapNumber").alias("lap_number"),
            F.col("LapTime_seconds").alias("lap_time_seconds"),
            "trace_end_seconds",
            "difference_seconds",
        )
    )


def check_trace_duration(spark: SparkSession, root: str) -> DataFrame:
    """Timed laps whose telemetry trace does not end at the lap time, to within 0.01 s."""
    t = RawTables(spark, root)
    return build_trace_duration_faults(current_laps(t.laps()), t.telemetry())


def build_backward_distances(telemetry: DataFrame) -> DataFrame:
    """Samples whose distance is below the previous sample's within a lap's trace."""
    s = cleaned_samples(telemetry)
    w = Window.partitionBy(*LAP_KEY_RAW).orderBy("sample_index")
    return (
        s.withColumn("previous_distance_m", F.lag("Distance").over(w))
        .where(F.col("Distance") < F.col("previous_distance_m"))
        .select(
            *staged_session(),
            F.col("Driver").alias("driver_code"),
            as_int("LapNumber").alias("lap_number"),
            F.col("Time_seconds").alias("elapsed_seconds"),
            F.col("Distance").alias("distance_m"),
            "previous_distance_m",
        )
    )


def check_distance_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Samples where distance runs backwards within a lap's trace."""
    return build_backward_distances(RawTables(spark, root).telemetry())

