"""Session analytics over current laps: leaderboards, sectors, stints, traps, deletions, form.

Laps are few next to telemetry (a session has a few hundred), so these jobs group
by session or driver directly; aggregates are partial before every exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import as_int, is_legal, is_timed, nan_to_null, staged_session
from lapdelta.plans.laps import build_best_lap_times, build_pole_drivers, build_pole_times, current_laps
from lapdelta.schemas import DRIVER_KEY_RAW, SESSION, SESSION_RAW
from lapdelta.sources.tables import RawTables


def _laps(spark: SparkSession, root: str) -> DataFrame:
    return current_laps(RawTables(spark, root).laps())


def legal_laps(laps: DataFrame) -> DataFrame:
    """Current laps that are timed and not struck off."""
    return laps.where(is_legal("LapTime_seconds", "Deleted"))


def build_leaderboard(laps: DataFrame) -> DataFrame:
    """Drivers ranked per session by best legal lap, with gaps to the leader and the next faster.

    Ties share a position. The interval is to the largest strictly smaller best: the
    first row of a tie group takes the previous row's best, and later rows of the
    group carry that value forward.
    """
    best = (
        legal_laps(laps)
        .groupBy(*DRIVER_KEY_RAW)
        .agg(F.min("LapTime_seconds").alias("best_lap_seconds"), F.count("*").alias("legal_laps"))
    )
    w = Window.partitionBy(*SESSION_RAW).orderBy("best_lap_seconds", "Driver")
    whole = Window.partitionBy(*SESSION_RAW)
    prev = F.lag("best_lap_seconds").over(w)
    return (
        best.withColumn("position", F.rank().over(w).cast("int"))
        .withColumn("_smaller", F.when(prev < F.col("best_lap_seconds"), prev))
        .withColumn(
            "_faster",
            F.last("_smaller", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .withColumn("_leader", F.min("best_lap_seconds").over(whole))
        .select(
            *staged_session(),
            F.col("Driver").alias("driver_code"),
            "position",
            "best_lap_seconds",
            "legal_laps",
            (F.col("best_lap_seconds") - F.col("_leader")).alias("gap_to_leader_seconds"),
            (F.col("best_lap_seconds") - F.col("_faster")).alias("interval_seconds"),
        )
    )


def session_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per session, drivers ranked by best legal lap with gaps to the leader and the car ahead."""
    return build_leaderboard(_laps(spark, root))


SECTORS = ["Sector1Time_seconds", "Sector2Time_seconds", "Sector3Time_seconds"]


def build_sector_gaps(laps: DataFrame) -> DataFrame:
    """Each driver's best time per sector minus the session's best for that sector."""
    bests = laps.groupBy(*DRIVER_KEY_RAW).agg(
        *[F.min(nan_to_null(s)).alias(f"_b{i}") for i, s in enumerate(SECTORS, 1)]
    )
    whole = Window.partitionBy(*SESSION_RAW)
    out = bests.where(F.col("_b1").isNotNull() | F.col("_b2").isNotNull() | F.col("_b3").isNotNull())
    for i in (1, 2, 3):
        out = out.withColumn(f"gap_sector{i}_seconds", F.col(f"_b{i}") - F.min(f"_b{i}").over(whole))
    return out.select(
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        "gap_sector1_seconds",
        "gap_sector2_seconds",
        "gap_sector3_seconds",
        (F.col("gap_sector1_seconds") + F.col("gap_sector2_seconds") + F.col("gap_sector3_seconds")).alias(
            "total_sector_gap_seconds"
        ),
    )


def sector_gap_to_pole(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and session, each sector's best time against the session's best."""
    return build_sector_gaps(_laps(spark, root))


def build_theoretical_best(laps: DataFrame) -> DataFrame:
    """Ideal lap from a driver's three best sectors, against their best timed lap."""
    per = laps.groupBy(*DRIVER_KEY_RAW).agg(
        *[F.min(nan_to_null(s)).alias(f"best_sector{i}_seconds") for i, s in enumerate(SECTORS, 1)],
        F.min(F.when(is_timed("LapTime_seconds"), F.col("LapTime_seconds"))).alias("best_lap_seconds"),
    )
    ideal = F.col("best_sector1_seconds") + F.col("best_sector2_seconds") + F.col("best_sector3_seconds")
    return per.select(
        *staged_session(),
        F.col("Driver").alias("driver_code"),
        "best_sector1_seconds",
        "best_sector2_seconds",
        "best_sector3_seconds",
        ideal.alias("ideal_lap_seconds"),
        "best_lap_seconds",
        (F.col("best_lap_seconds") - ideal).alias("potential_gain_seconds"),
    )


def theoretical_best_lap(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and session, the ideal lap of their best sectors against their best lap."""
    return build_theoretical_best(_laps(spark, root))


def build_stint_trends(laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Least-squares trend of legal lap time against tyre age per driver stint."""
    usable = legal_laps(laps).where(
        nan_to_null("Stint").isNotNull() & nan_to_null("TyreLife").isNotNull()
    )
    return (
        usable.groupBy(*DRIVER_KEY_RAW, "Stint")
        .agg(
            F.count("*").alias("laps"),
            F.regr_slope("LapTime_seconds", "TyreLife").alias("slope_seconds_per_lap"),
            F.regr_intercept("LapTime_seconds", "TyreLife").alias("intercept_seconds"),
            F.var_pop("TyreLife").alias("_spread"),
        )
        .where(F.col("laps") >= min_laps)
        .select(
            *staged_session(),
            F.col("Driver").alias("driver_code"),
            as_int("Stint").alias("stint"),
            "laps",
            F.when(F.col("_spread") > 0, F.col("slope_seconds_per_lap")).alias("slope_seconds_per_lap"),
            F.when(F.col("_spread") > 0, F.col("intercept_seconds")).alias("intercept_seconds"),
        )
    )


def stint_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Per driver stint, the trend of legal lap time against tyre age."""
    return build_stint_trends(_laps(spark, root))


def build_consistency(laps: DataFrame, min_laps: int = 2) -> DataFrame:
    """Mean, sample standard deviation and range of each driver's legal lap times."""
    return (
        legal_laps(laps)
        .groupBy(*DRIVER_KEY_RAW)
        .agg(
            F.count("*").alias("legal_laps"),
            F.avg("LapTime_seconds").alias("mean_lap_seconds"),
            F.stddev_samp("LapTime_seconds").alias("stddev_lap_seconds"),
            (F.max("LapTime_seconds") - F.min("LapTime_seconds")).alias("spread_seconds"),
        )
        .where(F.col("legal_laps") >= min_laps)
        .select(
            *staged_session(),
            F.col("Driver").alias("driver_code"),
            "legal_laps",
            "mean_lap_seconds",
            "stddev_lap_seconds",
            "spread_seconds",
        )
    )


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and session, mean and spread of legal lap times."""
    return build_consistency(_laps(spark, root))


def build_compound_pace(laps: DataFrame) -> DataFrame:
    """Per session and tyre compound (upper-cased, trimmed): legal laps, best and median time, drivers."""
    trimmed = F.upper(F.trim("Compound"))
    compound = F.when(trimmed != "", trimmed).otherwise("UNKNOWN")
    return (
        legal_laps(laps)
        .withColumn("compound", compound)
        .groupBy(*SESSION_RAW, "compound")
        .agg(
            F.count("*").alias("legal_laps"),
            F.min("LapTime_seconds").alias("best_lap_seconds"),
            F.median("LapTime_seconds").alias("median_lap_seconds"),
            F.count_distinct("Driver").alias("drivers"),
        )
        .select(*staged_session(), "compound", "legal_laps", "best_lap_seconds", "median_lap_seconds", "drivers")
    )


def tyre_compound_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per session and compound: legal laps run, best and median lap time."""
    return build_compound_pace(_laps(spark, root))


def build_track_evolution(laps: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Best legal lap per session and ``window_minutes`` window of the session clock.

    A lap belongs to the window in which it starts.
    """
    width = float(window_minutes * 60)
    bucket = F.floor(F.col("LapStartTime_seconds") / F.lit(width)).cast("int")
    return (
        legal_laps(laps)
        .where(nan_to_null("LapStartTime_seconds").isNotNull())
        .withColumn("window_index", bucket)
        .groupBy(*SESSION_RAW, "window_index")
        .agg(F.count("*").alias("legal_laps"), F.min(F.struct("LapTime_seconds", "Driver")).alias("_best"))
        .select(
            *staged_session(),
            "window_index",
            "legal_laps",
            F.col("_best.LapTime_seconds").alias("best_lap_seconds"),
            F.col("_best.Driver").alias("best_driver_code"),
        )
    )


def track_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Best legal lap per session and 10-minute window of the session clock."""
    return build_track_evolution(_laps(spark, root))


TRAPS = [("I1", "SpeedI1"), ("I2", "SpeedI2"), ("FL", "SpeedFL"), ("ST", "SpeedST")]


def build_speed_traps(laps: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` drivers per session and trap by their highest recorded speed there."""
    per = laps.groupBy(*DRIVER_KEY_RAW).agg(*[F.max(nan_to_null(c)).alias(t) for t, c in TRAPS])
    cells = F.explode(F.array(*[F.struct(F.lit(t).alias("trap"), F.col(t).alias("speed_kph")) for t, _ in TRAPS]))
    long = per.select(*DRIVER_KEY_RAW, cells.alias("_c")).select(*DRIVER_KEY_RAW, "_c.trap", "_c.speed_kph")
    w = Window.partitionBy(*SESSION_RAW, "trap").orderBy(F.col("speed_kph").desc(), F.col("Driver"))
    return (
        long.where(F.col("speed_kph").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select(*staged_session(), "trap", "rank", F.col("Driver").alias("driver_code"), "speed_kph")
    )


def speed_trap_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per session and speed trap, the three fastest drivers."""
    return build_speed_traps(_laps(spark, root))


def normalized_reason(c: str = "DeletedReason"):
    """Reason text trimmed, inner white space collapsed, upper-cased; empty or null as UNSPECIFIED."""
    r = F.upper(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))
    return F.when(r.isNull() | (r == ""), F.lit("UNSPECIFIED")).otherwise(r)


def build_deleted_laps_report(laps: DataFrame) -> DataFrame:
    """Per session: struck-off laps, drivers hit, and the most common reason (smallest on a tie)."""
    deleted = laps.where(F.col("Deleted").isNotNull() & (F.col("Deleted") != 0)).withColumn(
        "reason", normalized_reason()
    )
    totals = deleted.groupBy(*SESSION_RAW).agg(
        F.count("*").alias("deleted_laps"), F.countDistinct("Driver").alias("drivers_affected")
    )
    reasons = deleted.groupBy(*SESSION_RAW, "reason").agg(F.count("*").alias("top_reason_laps"))
    w = Window.partitionBy(*SESSION_RAW).orderBy(F.col("top_reason_laps").desc(), F.col("reason"))
    top = (
        reasons.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*SESSION_RAW, F.col("reason").alias("top_reason"), "top_reason_laps")
    )
    return totals.join(top, SESSION_RAW).select(
        *staged_session(), "deleted_laps", "drivers_affected", "top_reason", "top_reason_laps"
    )


def deleted_laps_report(spark: SparkSession, root: str) -> DataFrame:
    """Per session, struck-off laps, drivers affected and the most common reason."""
    return build_deleted_laps_report(_laps(spark, root))


LATE_AFTER_SECONDS = 3600


def _late_rows(raw: DataFrame, catalog: DataFrame, table_name: str, late_after: int) -> DataFrame:
    # Rows of one delivery batch share ingested_at: counting per (session, ingested_at)
    # first shrinks the input to one row per batch before the join with the catalog.
    batches = raw.groupBy(*SESSION_RAW, "ingested_at").agg(F.count("*").alias("_rows"))
    ends = catalog.select(*SESSION_RAW, "scheduled_end")
    delay = F.timestamp_diff("MICROSECOND", F.col("scheduled_end"), F.col("ingested_at")) / F.lit(1e6)
    return (
        batches.join(ends, SESSION_RAW)
        .withColumn("_delay", delay)
        .where(F.col("_delay") > late_after)
        .groupBy(*SESSION_RAW)
        .agg(F.sum("_rows").cast("long").alias("late_rows"), F.max("_delay").alias("max_delay_seconds"))
        .select(F.lit(table_name).alias("table_name"), *staged_session(), "late_rows", "max_delay_seconds")
    )


def build_late_arrivals(
    raw_laps: DataFrame, raw_telemetry: DataFrame, catalog: DataFrame, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Per session and raw table, rows landed more than ``late_after`` s after the scheduled end."""
    return _late_rows(raw_laps, catalog, "lap_times", late_after).unionByName(
        _late_rows(raw_telemetry, catalog, "car_telemetry", late_after)
    )


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that landed more than an hour after their session's scheduled end."""
    t = RawTables(spark, root)
    return build_late_arrivals(t.laps(), t.telemetry(), t.sessions())


def build_circuit_year_over_year(laps: DataFrame, catalog: DataFrame, circuits: DataFrame) -> DataFrame:
    """Pole time per session at each circuit and its change from the previous season's session."""
    poles = (
        laps.where(is_timed("LapTime_seconds"))
        .groupBy(*SESSION_RAW)
        .agg(F.min("LapTime_seconds").alias("pole_lap_time_seconds"))
    )
    joined = poles.join(catalog.select(*SESSION_RAW, "circuit_id"), SESSION_RAW).join(
        circuits.select("circuit_id", "circuit_name"), "circuit_id", "left"
    )
    w = Window.partitionBy("series", "circuit_id", "session").orderBy("season", F.col("round").cast("int"))
    return joined.select(
        "series",
        "circuit_id",
        "circuit_name",
        F.col("session").alias("session_name"),
        "season",
        F.col("round").cast("int").alias("round_number"),
        "pole_lap_time_seconds",
        (F.col("pole_lap_time_seconds") - F.lag("pole_lap_time_seconds").over(w)).alias("change_seconds"),
    )


def circuit_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """How the pole time at each circuit changes from one season to the next."""
    t = RawTables(spark, root)
    return build_circuit_year_over_year(current_laps(t.laps()), t.sessions(), t.circuits())


def build_driver_form(laps: DataFrame) -> DataFrame:
    """Per driver and season, the mean and best gap of their best laps to pole, in percent."""
    gaps = build_best_lap_times(laps).join(build_pole_times(laps), SESSION)
    pct = F.lit(100.0) * (F.col("lap_time_seconds") / F.col("pole_lap_time_seconds") - F.lit(1.0))
    return (
        gaps.withColumn("gap_pct", pct)
        .groupBy("driver_code", "season")
        .agg(
            F.count("*").alias("sessions"),
            F.avg("gap_pct").alias("mean_gap_pct"),
            F.min("gap_pct").alias("best_gap_pct"),
            F.count_if(F.col("gap_pct") == 0).alias("poles"),
        )
    )


def driver_form_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and season, how close their best laps came to pole on average."""
    return build_driver_form(_laps(spark, root))


def build_pole_conflicts(laps: DataFrame) -> DataFrame:
    """Sessions whose flagged pole sitters (deleted laps counted) exclude the compared driver."""
    best = build_best_lap_times(laps)
    least = build_pole_times(laps)
    flagged = (
        best.join(least, SESSION)
        .where(F.col("lap_time_seconds") == F.col("pole_lap_time_seconds"))
        .groupBy(*SESSION)
        .agg(
            F.array_join(F.sort_array(F.collect_list("driver_code")), ", ").alias("flagged_codes"),
            F.collect_list("driver_code").alias("_flagged"),
            F.min("pole_lap_time_seconds").alias("_least"),
        )
    )
    compared = build_pole_drivers(laps).select(
        *SESSION, F.col("driver_code").alias("compared_code"), F.col("lap_time_seconds").alias("_legal")
    )
    return (
        flagged.join(compared, SESSION, "left")
        .where(F.col("compared_code").isNull() | ~F.array_contains("_flagged", F.col("compared_code")))
        .select(
            *SESSION,
            "flagged_codes",
            "compared_code",
            (F.col("_legal") - F.col("_least")).alias("legal_gap_seconds"),
        )
    )


def pole_definition_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions where the flagged pole sitter differs from the driver every lap is compared with."""
    return build_pole_conflicts(_laps(spark, root))
