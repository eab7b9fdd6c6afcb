"""Corner reports: gaps to pole by corner, what caused them, and a corner map measured from all laps.

A circuit has a few dozen corners at most. They travel as one array per session, and each grid point
picks its nearest corner from it, so no range join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import nan_to_null, staged_session
from lapdelta.plans.gaps import (
    GRID_INTERVALS,
    best_lap_keys,
    build_delta,
    build_grid,
    driver_lap_figures,
    resample_best_laps,
    session_poles,
)
from lapdelta.plans.laps import current_laps, session_list
from lapdelta.plans.telemetry import distinct_samples
from lapdelta.schemas import DRIVER_KEY, LAP_KEY_RAW, SESSION, SESSION_RAW
from lapdelta.sources.sinks import read_sessions, write_sessions
from lapdelta.sources.tables import RawTables
from lapdelta.sources.workspace import fresh_dir, stash

FULL_THROTTLE_PCT = 99.0
#: Grid points either side that a corner is the slowest of.
APART = 10


def circuit_corner_lists(corners: DataFrame) -> DataFrame:
    """One array ``corners`` per series and circuit; corners without a usable distance are left out."""
    known = corners.where(nan_to_null("distance_m").isNotNull())
    corner = F.struct("distance_m", "corner_number")
    return known.groupBy("series", "circuit_id").agg(F.collect_set(corner).alias("corners"))


def nearest_corner(position: Column, corners: Column) -> Column:
    """The corner nearest to ``position``, as ``(away, number, at)``; of equally near ones the lowest number."""

    def away(corner: Column) -> Column:
        off = F.abs(corner["distance_m"] - position)
        return F.struct(off.alias("away"), corner["corner_number"].alias("number"), corner["distance_m"].alias("at"))

    return F.array_min(F.transform(corners, away))


def session_circuits(laps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Circuit of every session of ``laps`` in the catalog, matched on the session's text as given."""
    held = catalog.select(*SESSION_RAW, "circuit_id").join(laps.select(*SESSION_RAW).distinct(), SESSION_RAW, "left_semi")
    return held.select(*staged_session(), "circuit_id")


def at_corners(points: DataFrame, laps: DataFrame, catalog: DataFrame, corners: DataFrame) -> DataFrame:
    """Grid points with the ``corner_number`` of the nearest corner; sessions without corners are left out."""
    sessions = session_circuits(laps, catalog).join(circuit_corner_lists(corners), ["series", "circuit_id"])
    number = nearest_corner(F.col("nominal_distance_m"), F.col("corners"))["number"]
    return points.join(sessions, SESSION).withColumn("corner_number", number).drop("corners", "circuit_id")


def build_corner_gaps(points: DataFrame) -> DataFrame:
    """Per driver and corner: time gained or lost, the gap after it, and both drivers' lowest speed.

    ``points`` are rows of the delta to pole with a corner. A driver's changes add up to the same total as in the segment fact.
    """
    return points.groupBy(*DRIVER_KEY, "corner_number").agg(
        F.sum(F.coalesce("delta_change_seconds", F.lit(0.0))).alias("delta_change_seconds"),
        F.max_by("delta_to_pole_seconds", "grid_index").alias("cumulative_delta_seconds"),
        F.min("speed_kph").alias("min_speed_kph"),
        F.min("pole_speed_kph").alias("pole_min_speed_kph"),
        F.count("*").alias("grid_points"),
    )


def corner_gap_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Time each driver gains or loses against the pole driver at every numbered corner.

    It is written by session to ``target``, where it replaces the sessions of ``root``, and read back.
    """
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    figures = stash(driver_lap_figures(laps), "lap-figures")
    samples = distinct_samples(t.telemetry().join(best_lap_keys(figures), LAP_KEY_RAW, "left_semi"))
    delta = build_delta(resample_best_laps(samples), session_poles(figures))
    path = target or fresh_dir(spark, "corner-gap-fact")
    gaps = build_corner_gaps(at_corners(delta, laps, t.sessions(), t.corners()))
    write_sessions(gaps, path, SESSION, ["driver_code", "corner_number"], session_list(t.laps()))
    return read_sessions(spark, path)


def build_corner_causes(points: DataFrame, poles: DataFrame) -> DataFrame:
    """Where each driver brakes, is slowest and is back at full throttle, per corner, beside the pole driver.

    ``points`` are rows of the delta to pole with a corner and the channels ``Brake`` and ``Throttle``.
    """
    there = Window.partitionBy(*DRIVER_KEY, "corner_number")
    slowest = F.min(F.when(F.col("speed_kph").isNotNull(), F.struct("speed_kph", "grid_index", "nominal_distance_m")))
    full = (F.col("grid_index") >= F.col("_slowest.grid_index")) & (nan_to_null("Throttle") >= FULL_THROTTLE_PCT)

    def first_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct("grid_index", "nominal_distance_m")))["nominal_distance_m"]

    own = points.withColumn("_slowest", slowest.over(there)).groupBy(*DRIVER_KEY, "corner_number").agg(
        F.sum(F.coalesce("delta_change_seconds", F.lit(0.0))).alias("delta_change_seconds"),
        first_where(F.col("Brake")).alias("brake_start_m"),
        F.first("_slowest.nominal_distance_m").alias("slowest_m"),
        first_where(full).alias("full_throttle_m"),
    )
    corner = Window.partitionBy(*SESSION, "corner_number")
    is_pole = F.col("driver_code") == F.col("pole_driver_code")
    beside = own.join(poles, SESSION)
    places = ["brake_start_m", "slowest_m", "full_throttle_m"]
    return beside.select(
        *DRIVER_KEY,
        "corner_number",
        "delta_change_seconds",
        *places,
        *[F.max(F.when(is_pole, F.col(place))).over(corner).alias(f"pole_{place}") for place in places],
    )


def corner_gap_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why a driver gains or loses time at each corner: braking, lowest speed and return to full throttle."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    figures = stash(driver_lap_figures(laps), "lap-figures")
    samples = distinct_samples(t.telemetry().join(best_lap_keys(figures), LAP_KEY_RAW, "left_semi"))
    channels = ["Brake", "Throttle"]
    delta = build_delta(resample_best_laps(samples, carry=channels), session_poles(figures), carry=channels)
    return build_corner_causes(at_corners(delta, laps, t.sessions(), t.corners()), session_poles(figures))


def build_measured_corners(grid: DataFrame, sessions: DataFrame, circuits: DataFrame, corners: DataFrame) -> DataFrame:
    """Corners of every series and circuit where the mean speed of all best laps is lowest.

    A corner has the lowest mean speed within ``APART`` grid points either way, the first of equal ones. It is set beside the
    nearest published corner. Speeds are summed as decimals, so that equal means are equal in any order.
    """
    speed = F.col("speed_kph").cast("decimal(38,9)")
    profile = grid.join(sessions, SESSION).groupBy("series", "circuit_id", "grid_index").agg(
        (F.sum(speed).cast("double") / F.count("speed_kph")).alias("mean_speed_kph"), F.count("speed_kph").alias("traces")
    )
    along = Window.partitionBy("series", "circuit_id").orderBy("grid_index")
    lowest = F.min(F.struct("mean_speed_kph", "grid_index")).over(along.rangeBetween(-APART, APART))
    found = (
        profile.where(F.col("traces") > 0)
        .withColumn("_lowest", lowest["grid_index"])
        .where((F.col("_lowest") == F.col("grid_index")) & F.col("grid_index").between(APART, GRID_INTERVALS - APART))
        .join(circuits.where(nan_to_null("nominal_length_m").isNotNull()).select("circuit_id", "nominal_length_m"), "circuit_id")
        .withColumn("corner_number", F.row_number().over(along))
        .withColumn("distance_m", F.col("grid_index") / F.lit(float(GRID_INTERVALS)) * F.col("nominal_length_m"))
    )
    published = found.join(circuit_corner_lists(corners), ["series", "circuit_id"], "left")
    nearest = nearest_corner(F.col("distance_m"), F.col("corners"))
    return published.withColumn("_nearest", nearest).select(
        "series",
        "circuit_id",
        "corner_number",
        "distance_m",
        "mean_speed_kph",
        "traces",
        F.col("_nearest.number").alias("published_corner_number"),
        (F.col("distance_m") - F.col("_nearest.at")).alias("published_offset_m"),
    )


def build_corner_map(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit's corners as all drivers' speeds show them, and how far the published ones are off."""
    t = RawTables(spark, root)
    laps = current_laps(t.laps())
    sessions = session_circuits(laps, t.sessions())
    return build_measured_corners(build_grid(laps, t.telemetry()), sessions, t.circuits(), t.corners())
