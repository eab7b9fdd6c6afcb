"""Trace analytics: DRS, braking, throttle and gear use, distance marks and lap-by-lap grids.

Per-sample measures (time or distance held until the next sample, runs of flagged
samples) are windows over one lap's trace, partitioned by the lap key; they reuse the
exchange that brings each lap's samples together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import as_int, is_timed, staged_session
from lapdelta.operators.dealing import deal_rows
from lapdelta.operators.resample import GridAxis, asof_on_grid, resample_on_grid
from lapdelta.operators.runs import held_values, run_ids
from lapdelta.plans.gaps import GRID_INTERVALS, build_grid, driver_lap_figures, resample_to_grid, session_poles
from lapdelta.plans.laps import best_laps, build_pole_times, current_laps
from lapdelta.plans.telemetry import (
    TRACE_ORDER,
    best_lap_traces,
    build_lap_lengths,
    build_mean_lap_lengths,
    cleaned_samples,
)
from lapdelta.schemas import DRIVER_KEY, LAP_KEY_RAW, SESSION, SESSION_RAW
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import stash

DRS_OPEN_CODES = [10, 12, 14]
FULL_THROTTLE_PCT = 99.0
ORDER = ["sample_index"]


def _best_traces(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return best_lap_traces(current_laps(t.laps()), t.telemetry())


def _driver_out() -> list:
    return [*staged_session(), F.col("Driver").alias("driver_code")]


def build_drs_open_distance(traces: DataFrame) -> DataFrame:
    """Distance covered with the rear wing open and the number of openings, per best lap."""
    is_open = F.col("DRS").isin(DRS_OPEN_CODES)
    held = held_values(traces, LAP_KEY_RAW, ORDER, "Distance", "_held_m")
    runs = run_ids(held, LAP_KEY_RAW, ORDER, is_open, "_run")
    return (
        runs.groupBy(*LAP_KEY_RAW)
        .agg(
            F.coalesce(F.sum(F.when(is_open, F.col("_held_m"))), F.lit(0.0)).alias("drs_open_m"),
            F.coalesce(F.max("_run"), F.lit(0)).cast("long").alias("drs_activations"),
            F.count("DRS").alias("_with_drs"),
        )
        .where(F.col("_with_drs") > 0)
        .select(*_driver_out(), "drs_open_m", "drs_activations")
    )


def drs_open_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance each driver covers with the rear wing open on their best lap."""
    return build_drs_open_distance(_best_traces(spark, root))


def build_braking_zones(traces: DataFrame) -> DataFrame:
    """Maximal runs of braking samples on each best lap, with distances, speeds and duration."""
    runs = run_ids(traces, LAP_KEY_RAW, ORDER, F.col("Brake"), "zone_number")
    return (
        runs.where(F.col("zone_number").isNotNull())
        .groupBy(*LAP_KEY_RAW, "zone_number")
        .agg(
            F.min_by("Distance", "sample_index").alias("start_distance_m"),
            F.max_by("Distance", "sample_index").alias("end_distance_m"),
            F.min_by("Speed", "sample_index").alias("entry_speed_kph"),
            F.min("Speed").alias("min_speed_kph"),
            (F.max_by("Time_seconds", "sample_index") - F.min_by("Time_seconds", "sample_index")).alias(
                "duration_seconds"
            ),
        )
        .select(
            *_driver_out(),
            "zone_number",
            "start_distance_m",
            "end_distance_m",
            "entry_speed_kph",
            "min_speed_kph",
            "duration_seconds",
        )
    )


def braking_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's braking zones on their best lap."""
    return build_braking_zones(_best_traces(spark, root))


def build_full_throttle_share(traces: DataFrame) -> DataFrame:
    """Share of each best lap's duration held at full throttle (at least 99 %)."""
    held = held_values(traces, LAP_KEY_RAW, ORDER, "Time_seconds", "_held_s")
    full = F.col("Throttle") >= F.lit(FULL_THROTTLE_PCT)
    return (
        held.groupBy(*LAP_KEY_RAW)
        .agg(
            (F.max("Time_seconds") - F.min("Time_seconds")).alias("trace_seconds"),
            F.coalesce(F.sum(F.when(full, F.col("_held_s"))), F.lit(0.0)).alias("full_throttle_seconds"),
        )
        .where(F.col("trace_seconds") > 0)
        .select(
            *_driver_out(),
            "trace_seconds",
            "full_throttle_seconds",
            (F.col("full_throttle_seconds") / F.col("trace_seconds")).alias("full_throttle_share"),
        )
    )


def full_throttle_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each driver's best lap spent at full throttle."""
    return build_full_throttle_share(_best_traces(spark, root))


def build_gear_time(traces: DataFrame) -> DataFrame:
    """Time held in each gear over each best lap, and its share of the trace's span."""
    held = held_values(traces, LAP_KEY_RAW, ORDER, "Time_seconds", "_held_s")
    span = Window.partitionBy(*LAP_KEY_RAW)
    return (
        held.withColumn("_span", F.max("Time_seconds").over(span) - F.min("Time_seconds").over(span))
        .withColumn("gear", F.coalesce(F.col("nGear"), F.lit(-1)).cast("long"))
        .groupBy(*LAP_KEY_RAW, "gear")
        .agg(F.coalesce(F.sum("_held_s"), F.lit(0.0)).alias("seconds"), F.max("_span").alias("_span"))
        .select(
            *_driver_out(),
            "gear",
            "seconds",
            F.when(F.col("_span") != 0, F.col("seconds") / F.col("_span")).alias("share"),
        )
    )


def gear_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Time each driver spends in each gear over their best lap."""
    return build_gear_time(_best_traces(spark, root))


MARK_METRES = 100.0


def build_distance_marks(samples: DataFrame, every_m: float = MARK_METRES) -> DataFrame:
    """For every trace, the latest sample at or before each whole ``every_m`` mark.

    Marks run from 0 to the trace's largest distance. This is an as-of match of a
    regular grid, done by letting each sample own the marks up to the next distance.
    """
    axis = GridAxis(step=every_m)
    whole = Window.partitionBy(*LAP_KEY_RAW)
    prepared = samples.withColumn("_max_mark", F.floor(F.max("Distance").over(whole) / F.lit(every_m)))
    matched = asof_on_grid(
        prepared.where(F.col("_max_mark") >= 0),
        LAP_KEY_RAW,
        [F.col("sample_index")],
        "Distance",
        axis,
        F.col("_max_mark"),
        index_col="_mark_index",
        value_col="_mark",
    )
    return matched.select(
        *_driver_out(),
        as_int("LapNumber").alias("lap_number"),
        F.col("_mark").cast("int").alias("mark_m"),
        F.col("Distance").alias("sample_distance_m"),
        F.col("Time_seconds").alias("sample_time_seconds"),
        F.col("Speed").alias("speed_kph"),
    )


def speed_at_distance_marks(spark: SparkSession, root: str) -> DataFrame:
    """Every traced lap's latest sample at or before each whole 100 m mark."""
    return build_distance_marks(cleaned_samples(RawTables(spark, root).telemetry()))


def build_all_laps_grid(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every timed lap's trace on the 501-point relative grid, with the session's best-lap length."""
    timed = laps.where(is_timed("LapTime_seconds")).select(*LAP_KEY_RAW)
    samples = cleaned_samples(telemetry, timed)
    means = build_mean_lap_lengths(build_lap_lengths(laps, telemetry))
    grid = resample_on_grid(
        samples,
        group=LAP_KEY_RAW,
        order=TRACE_ORDER,
        distance="Distance",
        time="Time_seconds",
        carry=["Speed"],
    )
    return (
        grid.select(
            *_driver_out(),
            as_int("LapNumber").alias("lap_number"),
            "grid_index",
            "grid_relative_position",
            F.col("Speed").alias("speed_kph"),
            F.col("elapsed_at_grid").alias("elapsed_seconds_at_grid"),
        )
        .join(means.select(*SESSION, "reference_lap_distance_m"), SESSION, "left")
        .select(
            *DRIVER_KEY,
            "lap_number",
            "grid_index",
            "grid_relative_position",
            (F.col("grid_relative_position") * F.col("reference_lap_distance_m")).alias("nominal_distance_m"),
            "speed_kph",
            "elapsed_seconds_at_grid",
        )
    )


def all_laps_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every timed lap's trace resampled onto the common 501-point relative grid."""
    t = RawTables(spark, root)
    return build_all_laps_grid(current_laps(t.laps()), t.telemetry())


def build_delta_to_own_best(all_grid: DataFrame, laps: DataFrame) -> DataFrame:
    """For every timed lap, its gap to the driver's own best lap at the finish and at worst."""
    best = best_laps(laps).select(
        *staged_session(), F.col("Driver").alias("driver_code"), as_int("LapNumber").alias("_best_lap")
    )
    best_grid = all_grid.join(best, DRIVER_KEY).where(F.col("lap_number") == F.col("_best_lap")).select(
        *DRIVER_KEY, "grid_index", F.col("elapsed_seconds_at_grid").alias("_best_elapsed")
    )
    point, rows = [*DRIVER_KEY, "grid_index"], laps.count() * (GRID_INTERVALS + 1)
    d = deal_rows(all_grid, point, rows).join(deal_rows(best_grid, point, rows), point).withColumn(
        "_delta", F.col("elapsed_seconds_at_grid") - F.col("_best_elapsed")
    )
    return d.groupBy(*DRIVER_KEY, "lap_number").agg(
        F.count("*").alias("common_points"),
        F.max_by("_delta", "grid_index").alias("finish_delta_seconds"),
        F.max("_delta").alias("worst_delta_seconds"),
        F.min_by("grid_index", F.struct(-F.col("_delta"), F.col("grid_index"))).alias("worst_grid_index"),
    )


def lap_delta_to_own_best(spark: SparkSession, root: str) -> DataFrame:
    """How far behind the driver's own best lap every timed lap ran, at the finish and at worst."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    return build_delta_to_own_best(build_all_laps_grid(laps, t.telemetry()), laps)


def build_driver_vs_driver(grid: DataFrame, driver_a: str, driver_b: str) -> DataFrame:
    """Elapsed-time gap between two drivers at every grid point both have, in every shared session.

    Both drivers' rows of a grid point meet in one group, which keeps the grid's partitioning on the session.
    """
    a, b = driver_a.upper(), driver_b.upper()
    is_a, is_b = F.col("driver_code") == F.lit(a), F.col("driver_code") == F.lit(b)
    elapsed = F.col("elapsed_seconds_at_grid")
    points = grid.where(is_a | is_b).groupBy(*SESSION, "grid_index").agg(
        F.max(F.when(is_a, F.col("nominal_distance_m"))).alias("nominal_distance_m"),
        F.max(F.when(is_a, elapsed)).alias("elapsed_a_seconds"),
        F.max(F.when(is_b, elapsed)).alias("elapsed_b_seconds"),
        (F.bool_or(is_a) & F.bool_or(is_b)).alias("_both"),
    )
    return points.where("_both").select(
        *SESSION,
        F.lit(a).alias("driver_a"),
        F.lit(b).alias("driver_b"),
        "grid_index",
        "nominal_distance_m",
        "elapsed_a_seconds",
        "elapsed_b_seconds",
        (F.col("elapsed_a_seconds") - F.col("elapsed_b_seconds")).alias("delta_seconds"),
    )


def most_shared_pair(grid: DataFrame) -> tuple[str, str]:
    """The two driver codes with the most best-lap traces (smallest codes on ties)."""
    top = (
        grid.select(*DRIVER_KEY)
        .distinct()
        .groupBy("driver_code")
        .agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), "driver_code")
        .take(2)
    )
    if len(top) < 2:
        raise ValueError("fewer than two drivers have a best-lap trace")
    return top[0][0], top[1][0]


def driver_vs_driver_delta(
    spark: SparkSession, root: str, driver_a: str | None = None, driver_b: str | None = None
) -> DataFrame:
    """Gap between two drivers (by default the two with the most traces) at every common grid point."""
    grid = resample_to_grid(spark, root)
    if driver_a is None or driver_b is None:
        grid = stash(grid, "grid")
        driver_a, driver_b = most_shared_pair(grid)
    return build_driver_vs_driver(grid, driver_a, driver_b)


def build_segment_times(grid: DataFrame, segment_m: int = 100) -> DataFrame:
    """Each driver's time through every segment of the common grid.

    A segment's grid indexes are those whose display distance falls in it; it ends at
    its highest index and starts where the previous segment ends (index 0 for the
    first). A driver's time needs rows at both ends.
    """
    seg = (F.floor(F.col("nominal_distance_m") / F.lit(float(segment_m))) * F.lit(segment_m)).cast("int")
    g = grid.withColumn("segment_start_m", seg)
    ends = g.groupBy(*SESSION, "segment_start_m").agg(F.max("grid_index").alias("end_index"))
    w = Window.partitionBy(*SESSION).orderBy("segment_start_m")
    bounds = ends.withColumn("start_index", F.coalesce(F.lag("end_index").over(w), F.lit(0)))
    roles = bounds.select(
        *SESSION,
        "segment_start_m",
        F.explode(
            F.array(
                F.struct(F.col("start_index").alias("grid_index"), F.lit("start").alias("role")),
                F.struct(F.col("end_index").alias("grid_index"), F.lit("end").alias("role")),
            )
        ).alias("_b"),
    ).select(*SESSION, "segment_start_m", "_b.grid_index", "_b.role")
    at = g.drop("segment_start_m").join(roles, [*SESSION, "grid_index"])
    return (
        at.groupBy(*DRIVER_KEY, "segment_start_m")
        .agg(
            F.max(F.when(F.col("role") == "end", F.col("elapsed_seconds_at_grid"))).alias("_end"),
            F.max(F.when(F.col("role") == "start", F.col("elapsed_seconds_at_grid"))).alias("_start"),
        )
        .where(F.col("_end").isNotNull() & F.col("_start").isNotNull())
        .select(*DRIVER_KEY, "segment_start_m", (F.col("_end") - F.col("_start")).alias("segment_seconds"))
    )


def build_fastest_per_segment(grid: DataFrame) -> DataFrame:
    """For every segment of every session, the driver through it in the least time."""
    times = build_segment_times(grid)
    w = Window.partitionBy(*SESSION, "segment_start_m").orderBy("segment_seconds", "driver_code")
    count = Window.partitionBy(*SESSION, "segment_start_m")
    return (
        times.withColumn("_rank", F.row_number().over(w))
        .withColumn("drivers_compared", F.count("*").over(count))
        .where(F.col("_rank") == 1)
        .select(*SESSION, "segment_start_m", "driver_code", "segment_seconds", "drivers_compared")
    )


def fastest_driver_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """For every 100 m segment of every session, the driver who covered it fastest."""
    return build_fastest_per_segment(resample_to_grid(spark, root))


def build_virtual_best(grid: DataFrame, pole_times: DataFrame) -> DataFrame:
    """Per session, the sum of the fastest segment times against the pole time."""
    fastest = build_fastest_per_segment(grid)
    total = fastest.groupBy(*SESSION).agg(
        F.sum("segment_seconds").alias("virtual_best_seconds"),
        F.count("*").alias("segments"),
        F.count_distinct("driver_code").alias("distinct_leaders"),
    )
    return total.join(pole_times, SESSION, "left").select(
        *SESSION,
        "virtual_best_seconds",
        "segments",
        "distinct_leaders",
        "pole_lap_time_seconds",
        (F.col("pole_lap_time_seconds") - F.col("virtual_best_seconds")).alias("potential_gain_seconds"),
    )


def virtual_best_lap(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the lap made of the fastest driver's time in every segment, against pole."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    return build_virtual_best(build_grid(laps, t.telemetry()), build_pole_times(laps))


def build_trace_coverage(raw_laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per session: timed laps without a trace, best laps without a trace, traces without a lap.

    A session of either table has a row, even if none of its deliveries gives a current lap.
    """
    laps = current_laps(raw_laps)
    traced = telemetry.select(*LAP_KEY_RAW).distinct().withColumn("_traced", F.lit(True))
    timed = laps.where(is_timed("LapTime_seconds")).select(*LAP_KEY_RAW).withColumn("_timed", F.lit(True))
    lapped = laps.select(*LAP_KEY_RAW).withColumn("_lap", F.lit(True))
    best = best_laps(laps).select(*LAP_KEY_RAW).withColumn("_best", F.lit(True))
    allkeys = (
        lapped.join(traced, LAP_KEY_RAW, "full_outer")
        .join(timed, LAP_KEY_RAW, "left")
        .join(best, LAP_KEY_RAW, "left")
        .unionByName(raw_laps.select(*SESSION_RAW).distinct(), allowMissingColumns=True)
    )
    return (
        allkeys.groupBy("series", "season", "round", "session")
        .agg(
            F.count_if("_timed").alias("timed_laps"),
            F.count_if(F.col("_timed") & F.col("_traced").isNull()).alias("timed_laps_without_trace"),
            F.count_if(F.col("_best") & F.col("_traced").isNull()).alias("best_laps_without_trace"),
            F.count_if(F.col("_traced") & F.col("_lap").isNull()).alias("orphan_traces"),
        )
        .select(*staged_session(), "timed_laps", "timed_laps_without_trace", "best_laps_without_trace", "orphan_traces")
    )


def trace_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Per session, timed laps and best laps without a trace, and traces without a lap."""
    t = RawTables(spark, root)
    return build_trace_coverage(t.laps(), t.telemetry())


DROPOUT_SECONDS = 0.5


def build_sampling_gaps(samples: DataFrame, threshold_s: float = DROPOUT_SECONDS) -> DataFrame:
    """Consecutive samples of a trace further apart in time than ``threshold_s``."""
    w = Window.partitionBy(*LAP_KEY_RAW).orderBy("sample_index")
    return (
        samples.withColumn("_next_t", F.lead("Time_seconds").over(w))
        .where((F.col("_next_t") - F.col("Time_seconds")) > threshold_s)
        .select(
            *_driver_out(),
            as_int("LapNumber").alias("lap_number"),
            F.col("Time_seconds").alias("gap_start_seconds"),
            (F.col("_next_t") - F.col("Time_seconds")).alias("gap_seconds"),
            F.col("Distance").alias("gap_start_m"),
        )
    )


def telemetry_sampling_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dropouts: consecutive samples of a trace more than half a second apart."""
    return build_sampling_gaps(cleaned_samples(RawTables(spark, root).telemetry()))


APEX_HALF_WINDOW = 10
APEX_DROP_KPH = 15.0


def _highest_until(speeds: Column, stop: Callable[[Column], Column]) -> Column:
    """Highest of ``speeds`` after the last one that meets ``stop``; null when none follows it."""
    return F.aggregate(speeds, F.lit(None).cast("double"), lambda top, speed: F.when(~stop(speed), F.greatest(top, speed)))


def build_corner_apex_speeds(grid: DataFrame, poles: DataFrame, half_window: int = APEX_HALF_WINDOW) -> DataFrame:
    """Minimum speed of every driver around each corner apex of the session.

    Corners are taken from the compared (pole) driver's best lap: a grid point whose
    speed is the least within ``half_window`` points either side. The speed must fall by
    ``APEX_DROP_KPH`` before the point and recover as much after it, measured from the
    highest speed between the point and the next lower one on that side, or the lap's
    end. Braking and exit may so be of any length, and the ends of the lap are no
    corners. Of equally slow points without such a rise between them, the first counts.
    Every driver's least speed within that same window of grid points is
    then compared with the pole driver's, and drivers are ranked per corner (highest
    apex speed first). The window is expanded into its grid indexes and equi-joined,
    so no range join is needed.
    """
    pole_rows = grid.join(poles.withColumnRenamed("pole_driver_code", "driver_code"), DRIVER_KEY, "left_semi")
    along = Window.partitionBy(*DRIVER_KEY).orderBy("grid_index")
    near = along.rowsBetween(-half_window, half_window)
    whole_lap = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_session = Window.partitionBy(*SESSION).orderBy("grid_index")
    speed, at = F.col("speed_kph"), F.col("_at")
    earlier = F.slice("_lap", F.lit(1), at - 1)
    later = F.reverse(F.slice("_lap", at + 1, F.size("_lap")))
    apexes = (
        pole_rows.where(F.col("speed_kph").isNotNull())
        .withColumn("_local_min", F.min("speed_kph").over(near))
        .withColumn("_at", F.row_number().over(along))
        .withColumn("_lap", F.collect_list("speed_kph").over(whole_lap))
        .where(speed == F.col("_local_min"))
        .withColumn("_before", _highest_until(earlier, lambda other: other <= speed))
        .withColumn("_after", _highest_until(later, lambda other: other < speed))
        .where((F.col("_before") - speed >= APEX_DROP_KPH) & (F.col("_after") - speed >= APEX_DROP_KPH))
        .withColumn("corner_number", F.row_number().over(by_session).cast("int"))
        .select(
            *SESSION,
            "corner_number",
            F.col("grid_index").alias("apex_grid_index"),
            F.col("nominal_distance_m").alias("apex_nominal_m"),
        )
    )
    window_points = apexes.withColumn(
        "grid_index",
        F.explode(
            F.sequence(
                F.col("apex_grid_index") - half_window,
                F.col("apex_grid_index") + half_window,
            )
        ),
    )
    per_driver = (
        grid.join(window_points, [*SESSION, "grid_index"])
        .groupBy(*DRIVER_KEY, "corner_number", "apex_grid_index", "apex_nominal_m")
        .agg(F.min("speed_kph").alias("apex_speed_kph"))
        .where(F.col("apex_speed_kph").isNotNull())
    )
    compared = poles.withColumnRenamed("pole_driver_code", "driver_code")
    pole_speed = per_driver.join(compared, DRIVER_KEY, "left_semi").select(
        *SESSION, "corner_number", F.col("apex_speed_kph").alias("pole_apex_speed_kph")
    )
    rank = Window.partitionBy(*SESSION, "corner_number").orderBy(F.col("apex_speed_kph").desc(), "driver_code")
    return (
        per_driver.join(pole_speed, [*SESSION, "corner_number"], "left")
        .withColumn("speed_delta_kph", F.col("apex_speed_kph") - F.col("pole_apex_speed_kph"))
        .withColumn("rank", F.row_number().over(rank).cast("int"))
        .select(
            *SESSION,
            "corner_number",
            "apex_grid_index",
            "apex_nominal_m",
            "driver_code",
            "apex_speed_kph",
            "pole_apex_speed_kph",
            "speed_delta_kph",
            "rank",
        )
    )


def corner_apex_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Minimum speed at each corner apex of every best lap, compared across drivers per corner."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    figures = driver_lap_figures(laps)
    grid = build_grid(laps, t.telemetry())
    return build_corner_apex_speeds(grid, session_poles(figures))


def teammate_pairs(laps: DataFrame) -> DataFrame:
    """Every pair of teammates of each session, the smaller driver code first.

    Team text is compared trimmed and upper-cased, since the feed pads and re-cases it. A
    driver with several teams in a session has the smallest. A team's drivers in one
    session are few, which bounds the pairs.
    """
    team = F.upper(F.trim("Team"))
    own = laps.where(team != "").groupBy(*SESSION_RAW, "Driver").agg(F.min(team).alias("team"))
    a = own.select(*staged_session(), "team", F.col("Driver").alias("driver_a"))
    b = own.select(*staged_session(), "team", F.col("Driver").alias("driver_b"))
    return a.join(b, [*SESSION, "team"]).where("driver_a < driver_b")


def build_teammate_delta(grid: DataFrame, pairs: DataFrame) -> DataFrame:
    """Finish gap between teammates' best-lap traces, and at how many common points the first led."""
    elapsed = F.col("elapsed_seconds_at_grid")
    a = grid.select(*SESSION, F.col("driver_code").alias("driver_a"), "grid_index", elapsed.alias("_ea"))
    b = grid.select(*SESSION, F.col("driver_code").alias("driver_b"), "grid_index", elapsed.alias("_eb"))
    both = pairs.join(a, [*SESSION, "driver_a"]).join(b, [*SESSION, "driver_b", "grid_index"])
    return both.groupBy(*SESSION, "team", "driver_a", "driver_b").agg(
        F.count("*").alias("common_points"),
        F.max_by(F.col("_ea") - F.col("_eb"), "grid_index").alias("finish_gap_seconds"),
        F.count_if(F.col("_ea") < F.col("_eb")).alias("points_a_ahead"),
    )


def teammate_delta(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of teammates in a session, the finish gap and how much of the lap each led."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    return build_teammate_delta(build_grid(laps, t.telemetry()), teammate_pairs(laps))
