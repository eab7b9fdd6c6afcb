"""Lap-level jobs: current laps, the staged lap model, best laps, pole and drivers.

Every lap job starts from the *current* laps: per lap key the newest delivery, with
exact repeats counted once and keys whose newest deliveries disagree set aside (see
``operators.latest``). All groupings include the session, so any number of sessions
is processed at once and adding a session never changes another one's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import as_int, is_legal, is_timed, nan_to_null, natural_key, staged_session
from lapdelta.operators.latest import LatestRows, latest_per_key
from lapdelta.schemas import DRIVER_KEY_RAW, LAP_COLUMNS, LAP_KEY_RAW, SESSION, SESSION_RAW
from lapdelta.sources.sinks import read_sessions, write_sessions
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import fresh_dir


def split_current_laps(raw_laps: DataFrame) -> LatestRows:
    """Current laps and the quarantined deliveries of ambiguous lap keys."""
    return latest_per_key(raw_laps.select(*LAP_COLUMNS), LAP_KEY_RAW, "ingested_at")


def current_laps(raw_laps: DataFrame) -> DataFrame:
    """One row per lap key: its newest delivery, raw columns as given."""
    return split_current_laps(raw_laps).current


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_laps(RawTables(spark, root).laps())


def build_staged_laps(laps: DataFrame) -> DataFrame:
    """Rename and type current laps into the staged lap model; no lap is dropped."""
    return laps.select(
        natural_key("series", "season", "round", "session", "Driver", as_int("LapNumber")).alias("lap_id"),
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        F.col("DriverNumber").alias("driver_number"),
        F.col("Team").alias("team"),
        as_int("LapNumber").alias("lap_number"),
        as_int("Stint").alias("stint"),
        as_int("Position").alias("position"),
        nan_to_null("LapTime_seconds").alias("lap_time_seconds"),
        nan_to_null("Sector1Time_seconds").alias("sector1_seconds"),
        nan_to_null("Sector2Time_seconds").alias("sector2_seconds"),
        nan_to_null("Sector3Time_seconds").alias("sector3_seconds"),
        nan_to_null("LapStartTime_seconds").alias("lap_start_time_seconds"),
        F.col("LapStartDate").alias("lap_start_date"),
        nan_to_null("SpeedI1").alias("speed_i1_kph"),
        nan_to_null("SpeedI2").alias("speed_i2_kph"),
        nan_to_null("SpeedFL").alias("speed_fl_kph"),
        nan_to_null("SpeedST").alias("speed_st_kph"),
        F.col("Compound").alias("compound"),
        as_int("TyreLife").alias("tyre_life_laps"),
        F.col("FreshTyre").alias("is_fresh_tyre"),
        F.col("IsPersonalBest").alias("is_personal_best"),
        F.col("IsAccurate").alias("is_accurate"),
        F.coalesce(F.col("Deleted") != 0, F.lit(False)).alias("is_deleted"),
        F.col("DeletedReason").alias("deleted_reason"),
        F.col("TrackStatus").alias("track_status"),
    )


def stage_laps(spark: SparkSession, root: str) -> DataFrame:
    """The staged lap model over the current laps, keyed by a readable ``lap_id``."""
    return build_staged_laps(_current(spark, root))


def flag_eligible_laps(laps: DataFrame) -> DataFrame:
    """The three eligibility flags of every current lap: timed, legal, complete."""
    timed = is_timed("LapTime_seconds")
    complete = timed
    for s in ("Sector1Time_seconds", "Sector2Time_seconds", "Sector3Time_seconds"):
        complete = complete & is_timed(s)
    return laps.select(
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        as_int("LapNumber").alias("lap_number"),
        timed.alias("is_timed"),
        is_legal("LapTime_seconds", "Deleted").alias("is_legal"),
        complete.alias("is_complete"),
    )


def eligible_laps(spark: SparkSession, root: str) -> DataFrame:
    """Every current lap flagged as timed, timed and legal, and timed with all sectors."""
    return flag_eligible_laps(_current(spark, root))


def best_laps(laps: DataFrame) -> DataFrame:
    """Each driver's quickest timed current lap per session, deleted laps included.

    Ties go to the lower lap number. Drivers without a timed lap have no row. The
    top-1 per driver is planned as a window group limit, so only one row per driver
    survives the sort.
    """
    w = Window.partitionBy(*DRIVER_KEY_RAW).orderBy(F.col("LapTime_seconds"), F.col("LapNumber"))
    return (
        laps.where(is_timed("LapTime_seconds"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def fastest_lap(spark: SparkSession, root: str) -> DataFrame:
    """The whole current row of each driver's quickest timed lap in each session."""
    return best_laps(_current(spark, root)).select(*LAP_COLUMNS)


def build_best_lap_times(laps: DataFrame) -> DataFrame:
    """Least timed lap time per driver and session, deleted laps counted."""
    return (
        laps.where(is_timed("LapTime_seconds"))
        .groupBy(*DRIVER_KEY_RAW)
        .agg(F.min("LapTime_seconds").alias("lap_time_seconds"))
        .select(*staged_session(), F.col("Driver").alias("driver_code"), "lap_time_seconds")
    )


def best_lap_time(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's best lap time per session, counting deleted laps."""
    return build_best_lap_times(_current(spark, root))


def build_pole_times(laps: DataFrame) -> DataFrame:
    """Least timed lap time per session, deleted laps counted."""
    return (
        laps.where(is_timed("LapTime_seconds"))
        .groupBy(*SESSION_RAW)
        .agg(F.min("LapTime_seconds").alias("pole_lap_time_seconds"))
        .select(*staged_session(), "pole_lap_time_seconds")
    )


def pole_time(spark: SparkSession, root: str) -> DataFrame:
    """The pole time of each session: the least best lap time over its drivers."""
    return build_pole_times(_current(spark, root))


def build_pole_drivers(laps: DataFrame) -> DataFrame:
    """Owner of each session's fastest legal lap: the trace every driver is compared with.

    Ties go to the lower lap number, then the smaller driver code. Sessions whose
    timed laps are all deleted have no row.
    """
    w = Window.partitionBy(*SESSION_RAW).orderBy(F.col("LapTime_seconds"), F.col("LapNumber"), F.col("Driver"))
    return (
        laps.where(is_legal("LapTime_seconds", "Deleted"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            *staged_session(),
            F.col("Driver").alias("driver_code"),
            as_int("LapNumber").alias("lap_number"),
            F.col("LapTime_seconds").alias("lap_time_seconds"),
        )
    )


def pole_driver(spark: SparkSession, root: str) -> DataFrame:
    """The driver of each session's fastest legal lap, with that lap's number and time."""
    return build_pole_drivers(_current(spark, root))


def build_driver_dimension(laps: DataFrame) -> DataFrame:
    """Distinct (session, driver code, number, team) among current laps, timed or not.

    Team text is kept as given, so a team spelled two ways gives two rows.
    """
    return laps.select(
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        F.col("DriverNumber").alias("driver_number"),
        F.col("Team").alias("team"),
    ).distinct()


def driver_dimension(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Driver dimension per session, drivers without a timed lap included.

    It is written by session to ``target``, where it replaces the sessions of ``root``, and read back.
    """
    path, raw = target or fresh_dir(spark, "driver-dimension"), RawTables(spark, root).laps()
    write_sessions(build_driver_dimension(current_laps(raw)), path, SESSION, ["driver_code"], session_list(raw))
    return read_sessions(spark, path)


def build_drivers_without_timed_lap(laps: DataFrame) -> DataFrame:
    """Drivers who have current laps in a session but no timed one there."""
    return (
        laps.groupBy(*DRIVER_KEY_RAW)
        .agg(F.max(is_timed("LapTime_seconds").cast("int")).alias("_timed"))
        .where(F.col("_timed") == 0)
        .select(*staged_session(), F.col("Driver").alias("driver_code"))
    )


def drivers_without_timed_lap(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who appear in a session's laps but have no timed lap there."""
    return build_drivers_without_timed_lap(_current(spark, root))


def build_excluded_drivers(laps: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Per session, the sorted ', '-joined codes of drivers with laps but no timed lap.

    Every session present in the raw laps has a row; the list is empty text when no
    driver is excluded.
    """
    excluded = build_drivers_without_timed_lap(laps)
    sessions = raw_laps.select(*staged_session()).distinct()
    lists = excluded.groupBy(*SESSION).agg(
        F.array_join(F.sort_array(F.collect_set("driver_code")), ", ").alias("excluded_drivers"),
        F.count("*").alias("excluded_count"),
    )
    return sessions.join(lists, SESSION, "left").select(
        *SESSION,
        F.coalesce("excluded_drivers", F.lit("")).alias("excluded_drivers"),
        F.coalesce("excluded_count", F.lit(0)).cast("long").alias("excluded_count"),
    )


def excluded_drivers_list(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the drivers left without telemetry for lacking a timed lap."""
    raw = RawTables(spark, root).laps()
    return build_excluded_drivers(current_laps(raw), raw)


def session_list(raw_laps: DataFrame) -> DataFrame:
    """Distinct sessions present in the raw laps, with staged session columns."""
    return raw_laps.select(*staged_session()).distinct()
