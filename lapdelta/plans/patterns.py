"""Patterns behind the gap to pole: by speed over a season, along the lap, and over all fast laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import as_int, is_timed, staged_session
from lapdelta.plans.gaps import SEGMENT_METRES, build_gap_tables, driver_lap_figures, session_poles
from lapdelta.plans.laps import current_laps
from lapdelta.plans.traces import build_all_laps_grid
from lapdelta.schemas import DRIVER_KEY, DRIVER_KEY_RAW, SESSION
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import stash

SPEED_BAND_KPH = 50
#: Fast laps take at most this many times the driver's best.
FAST = 1.07


def _deltas_of_others(spark: SparkSession, root: str) -> DataFrame:
    """The delta to pole at every grid point, without the pole drivers' own rows."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    poles = session_poles(driver_lap_figures(laps)).withColumnRenamed("pole_driver_code", "driver_code")
    return build_gap_tables(laps, t.telemetry())[1].join(poles, DRIVER_KEY, "left_anti")


def build_gap_by_speed(delta: DataFrame, width_kph: int = SPEED_BAND_KPH) -> DataFrame:
    """Per season, kind of session and driver: time lost to pole in each band of the pole driver's speed.

    Points without a pole speed are a band of their own. Sessions are rolled up first, so that one driver's
    whole season is a few rows per session.
    """
    band = (F.floor(F.col("pole_speed_kph") / width_kph) * width_kph).cast("int")
    per_session = delta.groupBy(*DRIVER_KEY, band.alias("speed_band_kph")).agg(
        F.count("*").alias("points"), F.sum(F.coalesce("delta_change_seconds", F.lit(0.0))).alias("change")
    )
    return (
        per_session.groupBy("series", "season", "session_name", "driver_code", "speed_band_kph")
        .agg(F.count("*").alias("sessions"), F.sum("points").alias("grid_points"), F.sum("change").alias("total_change_seconds"))
        .withColumn("mean_change_seconds", F.col("total_change_seconds") / F.col("sessions"))
    )


def season_gap_by_speed(spark: SparkSession, root: str, width_kph: int = SPEED_BAND_KPH) -> DataFrame:
    """Whether each driver loses time to pole in slow corners, fast corners or on straights, over a season."""
    return build_gap_by_speed(_deltas_of_others(spark, root), width_kph)


def build_turning_points(delta: DataFrame) -> DataFrame:
    """Per driver and session: the largest lead over the pole driver, the last point ahead, and the time lost after it."""
    gap = F.col("delta_to_pole_seconds")
    ahead = gap < 0
    lead = F.min(F.when(ahead, F.struct(gap.alias("gap"), "grid_index", "nominal_distance_m")))
    last = F.max(F.when(ahead, F.struct("grid_index", "nominal_distance_m", gap.alias("gap"))))
    found = delta.groupBy(*DRIVER_KEY).agg(lead.alias("_lead"), last.alias("_last"), F.max_by(gap, "grid_index").alias("finish_delta_seconds"))
    return found.select(
        *DRIVER_KEY,
        F.coalesce(-F.col("_lead.gap"), F.lit(0.0)).alias("largest_lead_seconds"),
        F.col("_lead.nominal_distance_m").alias("largest_lead_m"),
        F.col("_last.nominal_distance_m").alias("last_ahead_m"),
        "finish_delta_seconds",
        (F.col("finish_delta_seconds") - F.col("_last.gap")).alias("lost_after_seconds"),
    )


def lap_turning_point(spark: SparkSession, root: str) -> DataFrame:
    """Where each driver's lap was lost to the pole driver."""
    return build_turning_points(_deltas_of_others(spark, root))


def build_repeated_losses(laps: DataFrame, telemetry: DataFrame, fast: float = FAST, segment_m: int = SEGMENT_METRES) -> DataFrame:
    """Per driver and segment: how many of their fast laps lose time to the pole lap there, and how much.

    A lap is fast up to ``fast`` times the driver's best of the session. A segment's change over a lap is worked out as in
    the segment fact, whose value is that of the best lap.
    """
    best = F.min(F.struct("LapTime_seconds", "LapNumber")).over(Window.partitionBy(*DRIVER_KEY_RAW))
    timed = laps.where(is_timed("LapTime_seconds")).withColumn("_best", best)
    fast_laps = stash(timed.where(F.col("LapTime_seconds") <= F.col("_best.LapTime_seconds") * fast), "fast-laps")
    lap = [*DRIVER_KEY, "lap_number"]
    best_keys = fast_laps.where(F.col("LapNumber") == F.col("_best.LapNumber")).select(
        *staged_session(), F.col("Driver").alias("driver_code"), as_int("LapNumber").alias("lap_number"), F.lit(True).alias("_is_best")
    )
    grid = build_all_laps_grid(fast_laps.drop("_best"), telemetry).join(best_keys, lap, "left")
    poles = session_poles(driver_lap_figures(laps))
    here = Window.partitionBy(*SESSION, "grid_index")
    along = Window.partitionBy(*lap).orderBy("grid_index")
    pole_time = F.when(F.col("_is_best") & (F.col("driver_code") == F.col("pole_driver_code")), F.col("elapsed_seconds_at_grid"))
    segment = (F.floor(F.col("nominal_distance_m") / F.lit(float(segment_m))) * F.lit(segment_m)).cast("int")
    changes = (
        grid.join(poles, SESSION)
        .withColumn("_gap", F.col("elapsed_seconds_at_grid") - F.max(pole_time).over(here))
        .where(F.col("_gap").isNotNull())
        .withColumn("_change", F.coalesce(F.col("_gap") - F.lag("_gap").over(along), F.lit(0.0)))
        .groupBy(*lap, segment.alias("segment_start_m"))
        .agg(F.sum("_change").alias("change"), F.max("_is_best").alias("_is_best"))
    )
    return changes.groupBy(*DRIVER_KEY, "segment_start_m").agg(
        F.count("*").alias("laps"),
        F.count_if(F.col("change") > 0).alias("laps_losing"),
        F.median("change").alias("median_change_seconds"),
        F.max(F.when(F.col("_is_best"), F.col("change"))).alias("best_lap_change_seconds"),
    )


def repeated_segment_losses(spark: SparkSession, root: str) -> DataFrame:
    """How often and how much each driver loses to pole in every segment over all their fast laps."""
    t = RawTables(spark, root)
    return build_repeated_losses(current_laps(t.laps()), t.telemetry())
