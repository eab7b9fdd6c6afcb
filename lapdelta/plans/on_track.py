"""Cars on track together: who was ahead on a best lap, and each session replayed by the second.

A sample's place on the session clock is its lap's start plus its time, in whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import as_int, nan_to_null, staged_session
from lapdelta.operators.resample import GridAxis, asof_on_grid
from lapdelta.plans.laps import best_laps, current_laps
from lapdelta.plans.telemetry import cleaned_samples
from lapdelta.plans.traces import build_distance_marks
from lapdelta.schemas import DRIVER_KEY, LAP_KEY_RAW, SESSION
from lapdelta.sources.tables import RawTables


def _clock_ms(start: Column, elapsed: Column) -> Column:
    return F.round((start + elapsed) * 1000).cast("long")


def _started(laps: DataFrame) -> DataFrame:
    """Laps whose start on the session clock is known."""
    return laps.where(nan_to_null("LapStartTime_seconds").isNotNull())


def with_car_ahead(passes: DataFrame, place: list[str]) -> DataFrame:
    """``passes(driver_code, lap_number, clock_ms)`` of each ``place`` with the last other driver to pass before, as ``ahead``.

    At the same time counts as before. Of others at the same time, the smaller code counts, then the lower lap.

    In order of time, a driver's passes without another driver in between are a run. The car ahead is the last
    pass of the run before, so one ordered pass finds it, without comparing passes in pairs.
    """
    car = F.struct("driver_code", "lap_number", "clock_ms")
    in_order = Window.partitionBy(*place).orderBy("clock_ms", F.desc("driver_code"), F.desc("lap_number"))
    before = F.lag(car).over(in_order)
    same_time = Window.partitionBy(*place, "clock_ms")
    return (
        passes.withColumn("_before", F.when(before["driver_code"] != F.col("driver_code"), before))
        .withColumn("_run", F.last("_before", ignorenulls=True).over(in_order))
        .withColumn("_first", F.min(car).over(same_time))
        .withColumn("_second", F.min(F.when(F.col("driver_code") != F.col("_first.driver_code"), car)).over(same_time))
        .withColumn("_beside", F.when(F.col("_first.driver_code") != F.col("driver_code"), F.col("_first")).otherwise(F.col("_second")))
        .withColumn("ahead", F.coalesce("_beside", "_run"))
        .drop("_before", "_run", "_first", "_second", "_beside")
    )


def build_traffic(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per driver and session: the closest gap to a car ahead on the best lap, where it was, and whose car."""
    started = _started(laps)
    key = [F.col("Driver").alias("driver_code"), as_int("LapNumber").alias("lap_number")]
    best = best_laps(laps).select(*staged_session(), *key, F.lit(True).alias("_is_best"))
    starts = started.select(*staged_session(), *key, "LapStartTime_seconds").join(best, [*DRIVER_KEY, "lap_number"], "left")
    samples = cleaned_samples(telemetry, started.select(*LAP_KEY_RAW))
    passes = build_distance_marks(samples).join(starts, [*DRIVER_KEY, "lap_number"])
    clock = _clock_ms(F.col("LapStartTime_seconds"), F.col("sample_time_seconds"))
    passes = passes.select(*DRIVER_KEY, "lap_number", "mark_m", "_is_best", clock.alias("clock_ms"))
    followed = with_car_ahead(passes, [*SESSION, "mark_m"]).where("_is_best")
    closest = F.struct((F.col("clock_ms") - F.col("ahead.clock_ms")).alias("gap_ms"), "mark_m", "ahead")
    return (
        followed.groupBy(*DRIVER_KEY)
        .agg(F.min(F.when(F.col("ahead").isNotNull(), closest)).alias("_closest"))
        .select(
            *DRIVER_KEY,
            (F.col("_closest.gap_ms") / F.lit(1000.0)).alias("closest_gap_seconds"),
            F.col("_closest.mark_m").alias("closest_gap_m"),
            F.col("_closest.ahead.driver_code").alias("ahead_driver_code"),
            F.col("_closest.ahead.lap_number").alias("ahead_lap_number"),
        )
    )


def traffic_on_best_laps(spark: SparkSession, root: str) -> DataFrame:
    """How close every driver came to the car ahead on their best lap, to tell spoilt laps from slow ones."""
    t = RawTables(spark, root)
    return build_traffic(current_laps(t.laps()), t.telemetry())


def build_replay(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each lap's position and speed at every whole second of the session clock, and how many cars were on track."""
    started = _started(laps).select(*LAP_KEY_RAW, "LapStartTime_seconds")
    samples = cleaned_samples(telemetry, started).join(started, LAP_KEY_RAW)
    lap = Window.partitionBy(*LAP_KEY_RAW)
    in_order = lap.orderBy("sample_index")
    clocked = (
        samples.withColumn("_clock", _clock_ms(F.col("LapStartTime_seconds"), F.col("Time_seconds")) / F.lit(1000.0))
        .withColumn("_next_clock", F.lead("_clock").over(in_order))
        .withColumn("_next_distance", F.lead("Distance").over(in_order))
        .withColumn("_last", F.floor(F.max("_clock").over(lap)))
    )
    seconds = asof_on_grid(
        clocked, LAP_KEY_RAW, ["sample_index"], "_clock", GridAxis(step=1.0), F.col("_last"), "clock_seconds", "_second"
    )
    share = (F.col("_second") - F.col("_clock")) / (F.col("_next_clock") - F.col("_clock"))
    towards_next = F.col("Distance") + (F.col("_next_distance") - F.col("Distance")) * share
    together = Window.partitionBy(*SESSION, "clock_seconds")
    return seconds.select(
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        as_int("LapNumber").alias("lap_number"),
        "clock_seconds",
        F.when(F.col("_next_clock").isNull(), F.col("Distance")).otherwise(towards_next).alias("distance_m"),
        F.col("Speed").alias("speed_kph"),
    ).withColumn("cars_on_track", F.size(F.collect_set("driver_code").over(together)).cast("long"))


def session_replay(spark: SparkSession, root: str) -> DataFrame:
    """Where each car was in every second of every session, on which lap and how fast."""
    t = RawTables(spark, root)
    return build_replay(current_laps(t.laps()), t.telemetry())
