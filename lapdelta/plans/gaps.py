"""Gap jobs: the common relative grid, the delta to the pole driver and the segment fact.

Plan shape, chosen for many sessions at once:

1. One aggregation over the current laps gives every driver's best lap, best legal
   lap and team (``driver_lap_figures``); the session's pole driver and pole time
   follow from it with a window over a session's few drivers.
2. Telemetry is semi-joined to the best-lap keys and resampled per lap. The
   de-duplication, ordering and interval windows share the one exchange of samples
   on the lap key. Adaptive execution broadcasts the keys when their measured size is
   below the broadcast threshold, so only best-lap samples are shuffled; otherwise a
   sort-merge semi join provides that same exchange.
3. The grid (at most 501 rows per driver and session) is exchanged once on the
   session. The mean lap length, the pole driver's time at each grid point, the
   change from the previous grid point and the segment roll-up are windows and a
   group-by that all reuse this partitioning: no self-join, no second pass over
   the telemetry.
4. Per-driver lap figures are joined last, to the few rows per driver the roll-up
   leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapdelta.functions.columns import is_legal, is_timed, natural_key, staged_session
from lapdelta.operators.resample import resample_on_grid
from lapdelta.plans.laps import current_laps, session_list
from lapdelta.plans.telemetry import TRACE_ORDER, distinct_samples, measured_traces
from lapdelta.schemas import DRIVER_KEY, DRIVER_KEY_RAW, LAP_KEY_RAW, SESSION, SESSION_RAW
from lapdelta.sources.sinks import read_sessions, write_sessions
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import fresh_dir, stash

GRID_INTERVALS = 500
SEGMENT_METRES = 100

GRID_COLUMNS = [
    *SESSION,
    "driver_code",
    "grid_index",
    "grid_relative_position",
    "nominal_distance_m",
    "speed_kph",
    "elapsed_seconds_at_grid",
]

DELTA_COLUMNS = [
    *SESSION,
    "driver_code",
    "grid_index",
    "grid_relative_position",
    "nominal_distance_m",
    "elapsed_seconds_at_grid",
    "pole_elapsed_seconds",
    "speed_kph",
    "pole_speed_kph",
    "delta_to_pole_seconds",
    "speed_delta_kph",
    "delta_change_seconds",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("gap_id", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round_number", T.IntegerType()),
        T.StructField("session_name", T.StringType()),
        T.StructField("driver_code", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("segment_start_m", T.IntegerType()),
        T.StructField("segment_end_m", T.IntegerType()),
        T.StructField("delta_change_seconds", T.DoubleType()),
        T.StructField("cumulative_delta_seconds", T.DoubleType()),
        T.StructField("avg_speed_kph", T.DoubleType()),
        T.StructField("pole_avg_speed_kph", T.DoubleType()),
        T.StructField("speed_delta_kph", T.DoubleType()),
        T.StructField("min_speed_kph", T.DoubleType()),
        T.StructField("lap_time_seconds", T.DoubleType()),
        T.StructField("pole_lap_time_seconds", T.DoubleType()),
        T.StructField("total_gap_seconds", T.DoubleType()),
        T.StructField("is_pole_sitter", T.BooleanType()),
        T.StructField("grid_points", T.LongType()),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()


def driver_lap_figures(laps: DataFrame) -> DataFrame:
    """Per driver and session: best lap, best legal lap, team, and the session's pole figures.

    * ``best_lap_number`` / ``lap_time_seconds``: the quickest timed lap, deleted laps
      included, the lower lap number on a tie;
    * ``team``: the smallest team text among the driver's laps;
    * ``pole_lap_time_seconds``: the session's least timed lap time, deleted included;
    * ``is_compared``: the driver owns the session's fastest legal lap (ties to the
      lower lap number, then the smaller code) - the trace everyone is compared with.

    One partial aggregation over the laps, then a window over each session's drivers.
    """
    best = F.min(F.when(is_timed("LapTime_seconds"), F.struct("LapTime_seconds", "LapNumber")))
    legal = F.min(
        F.when(is_legal("LapTime_seconds", "Deleted"), F.struct("LapTime_seconds", "LapNumber", "Driver"))
    )
    per_driver = laps.groupBy(*DRIVER_KEY_RAW).agg(
        best.alias("_best"), legal.alias("_legal"), F.min("Team").alias("team")
    )
    session = Window.partitionBy(*SESSION_RAW)
    return per_driver.select(
        *DRIVER_KEY_RAW,
        F.col("team"),
        F.col("_best.LapNumber").alias("best_lap_number"),
        F.col("_best.LapTime_seconds").alias("lap_time_seconds"),
        F.min("_best.LapTime_seconds").over(session).alias("pole_lap_time_seconds"),
        F.coalesce(F.col("_legal") == F.min("_legal").over(session), F.lit(False)).alias("is_compared"),
    )


def best_lap_keys(figures: DataFrame) -> DataFrame:
    """Lap key of every driver's best lap."""
    return figures.where(F.col("best_lap_number").isNotNull()).select(
        *SESSION_RAW, "Driver", F.col("best_lap_number").alias("LapNumber")
    )


def session_poles(figures: DataFrame) -> DataFrame:
    """Per session, the compared (pole) driver's code; sessions without a legal lap have no row."""
    return figures.where(F.col("is_compared")).select(*staged_session(), F.col("Driver").alias("pole_driver_code"))


def resample_best_laps(samples: DataFrame, intervals: int = GRID_INTERVALS, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct best-lap samples on the relative grid, exchanged once on the session.

    ``nominal_distance_m`` is the grid position times the session's mean measured lap length,
    each driver weighted once. Drivers whose traces reach no grid point count too. Each trace
    therefore sends one row with its length along with its grid rows, and the mean is a window over the
    session. It is summed through a fixed-scale decimal so it does not depend on the order
    partial sums arrive in. ``carry`` names more channels to keep from the sample that gives the speed.
    """
    grid = resample_on_grid(
        measured_traces(samples),
        group=LAP_KEY_RAW,
        order=TRACE_ORDER,
        distance="Distance",
        time="Time_seconds",
        carry=["Speed", "measured_m", *carry],
        intervals=intervals,
        trace_rows=True,
    ).select(
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        "grid_index",
        "grid_relative_position",
        F.col("Speed").alias("speed_kph"),
        F.col("elapsed_at_grid").alias("elapsed_seconds_at_grid"),
        F.when(F.col("grid_index").isNull(), F.col("measured_m").cast("decimal(38,9)")).alias("_length"),
        *carry,
    )
    by_session = Window.partitionBy(*SESSION)
    mean_length = F.sum("_length").over(by_session).cast("double") / F.count("_length").over(by_session).cast("double")
    return (
        grid.repartition(*SESSION)
        .withColumn("nominal_distance_m", F.col("grid_relative_position") * mean_length)
        .where(F.col("grid_index").isNotNull())
        .select(*GRID_COLUMNS, *carry)
    )


def build_grid(laps: DataFrame, telemetry: DataFrame, intervals: int = GRID_INTERVALS) -> DataFrame:
    """Every driver's best-lap trace on the common relative grid."""
    keys = best_lap_keys(driver_lap_figures(laps))
    samples = distinct_samples(telemetry.join(keys, LAP_KEY_RAW, "left_semi"))
    return resample_best_laps(samples, intervals)


def resample_to_grid(spark: SparkSession, root: str) -> DataFrame:
    """Best-lap traces on 501 relative positions with interpolated elapsed time."""
    t = RawTables(spark, root)
    return build_grid(current_laps(t.laps()), t.telemetry())


def build_delta(grid: DataFrame, poles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Gap to the session's pole driver at every grid point both have, and its change.

    The pole driver's time and speed at a grid point are window aggregates over that
    point's rows of the session, and the change is a window over the driver's points;
    both reuse the grid's partitioning on the session. ``carry`` names more columns of the grid to keep.
    """
    at_point = Window.partitionBy(*SESSION, "grid_index")
    along = Window.partitionBy(*DRIVER_KEY).orderBy("grid_index")
    is_pole = F.col("driver_code") == F.col("pole_driver_code")
    return (
        grid.join(poles, SESSION)
        .withColumn("_pole_here", F.max(is_pole.cast("int")).over(at_point))
        .withColumn("pole_elapsed_seconds", F.max(F.when(is_pole, F.col("elapsed_seconds_at_grid"))).over(at_point))
        .withColumn("pole_speed_kph", F.max(F.when(is_pole, F.col("speed_kph"))).over(at_point))
        .where(F.col("_pole_here") == 1)
        .withColumn("delta_to_pole_seconds", F.col("elapsed_seconds_at_grid") - F.col("pole_elapsed_seconds"))
        .withColumn("speed_delta_kph", F.col("speed_kph") - F.col("pole_speed_kph"))
        .withColumn(
            "delta_change_seconds", F.col("delta_to_pole_seconds") - F.lag("delta_to_pole_seconds").over(along)
        )
        .select(*DELTA_COLUMNS, *carry)
    )


def delta_to_pole(spark: SparkSession, root: str) -> DataFrame:
    """Gap in time and speed to the pole driver at every common grid point."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    return build_delta(build_grid(laps, t.telemetry()), session_poles(driver_lap_figures(laps)))


def build_segment_fact(delta: DataFrame, figures: DataFrame, segment_m: int = SEGMENT_METRES) -> DataFrame:
    """Time gained or lost against the pole driver in every ``segment_m`` segment.

    Changes are summed with null as 0, so a driver's changes add up to the final delta
    minus the first delta; the cumulative delta is the delta at the segment's last grid
    point. ``figures`` are the driver lap figures of the same laps.
    """
    seg = (F.floor(F.col("nominal_distance_m") / F.lit(float(segment_m))) * F.lit(segment_m)).cast("int")
    rolled = (
        delta.withColumn("segment_start_m", seg)
        .groupBy(*DRIVER_KEY, "segment_start_m")
        .agg(
            F.sum(F.coalesce("delta_change_seconds", F.lit(0.0))).alias("delta_change_seconds"),
            F.max_by("delta_to_pole_seconds", "grid_index").alias("cumulative_delta_seconds"),
            F.avg("speed_kph").alias("avg_speed_kph"),
            F.avg("pole_speed_kph").alias("pole_avg_speed_kph"),
            F.min("speed_kph").alias("min_speed_kph"),
            F.count("*").alias("grid_points"),
        )
    )
    per_driver = figures.select(
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        "team",
        "lap_time_seconds",
        "pole_lap_time_seconds",
    )
    return rolled.join(per_driver, DRIVER_KEY, "left").select(
        natural_key(*SESSION, "driver_code", "segment_start_m").alias("gap_id"),
        *SESSION,
        "driver_code",
        "team",
        "segment_start_m",
        (F.col("segment_start_m") + F.lit(segment_m)).alias("segment_end_m"),
        "delta_change_seconds",
        "cumulative_delta_seconds",
        "avg_speed_kph",
        "pole_avg_speed_kph",
        (F.col("avg_speed_kph") - F.col("pole_avg_speed_kph")).alias("speed_delta_kph"),
        "min_speed_kph",
        "lap_time_seconds",
        "pole_lap_time_seconds",
        (F.col("lap_time_seconds") - F.col("pole_lap_time_seconds")).alias("total_gap_seconds"),
        (F.col("lap_time_seconds") == F.col("pole_lap_time_seconds")).alias("is_pole_sitter"),
        "grid_points",
    )


def build_gap_tables(
    laps: DataFrame, telemetry: DataFrame, intervals: int = GRID_INTERVALS, segment_m: int = SEGMENT_METRES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Grid, delta and segment fact of every session, from current laps and raw telemetry.

    The per-driver lap figures feed three places (best-lap keys, the pole driver and
    the fact's lap columns) and hold one row per driver and session, so they are
    written once rather than recomputed from the laps for each.
    """
    figures = stash(driver_lap_figures(laps), "lap-figures")
    samples = distinct_samples(telemetry.join(best_lap_keys(figures), LAP_KEY_RAW, "left_semi"))
    grid = resample_best_laps(samples, intervals)
    delta = build_delta(grid, session_poles(figures))
    return grid, delta, build_segment_fact(delta, figures, segment_m)


def segment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The segment fact of every session, for reports that don't need it written."""
    t = RawTables(spark, root)
    return build_gap_tables(current_laps(t.laps()), t.telemetry())[2]


def segment_gap_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Flagship fact: time each driver gains or loses in every 100 m segment of the lap.

    It is written by session to ``target``, where it replaces the sessions of ``root``, and read back.
    """
    path = target or fresh_dir(spark, "segment-gap-fact")
    sessions = session_list(RawTables(spark, root).laps())
    write_sessions(segment_gaps(spark, root), path, SESSION, ["driver_code", "segment_start_m"], sessions)
    return read_sessions(spark, path)


def build_final_delta(delta: DataFrame) -> DataFrame:
    """Delta to the pole driver at each driver's last grid point."""
    return delta.groupBy(*DRIVER_KEY).agg(
        F.max("grid_index").alias("last_grid_index"),
        F.max_by("delta_to_pole_seconds", "grid_index").alias("interpolated_gap_seconds"),
    )


def final_delta(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated finish-line gap to the pole driver of every driver."""
    t = RawTables(spark, root)
    return build_final_delta(build_gap_tables(current_laps(t.laps()), t.telemetry())[1])
