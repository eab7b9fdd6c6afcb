"""Approximate aggregates: distinct counts, quantiles, heavy hitters and sampled estimates.

Sketches are built per session before anything is shuffled and merged afterwards, so
the raw telemetry is never exchanged: a KLL quantile sketch per session and a
HyperLogLog sketch per series and season are a few kilobytes each, whatever the
number of samples behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.functions.columns import nan_to_null, staged_session
from lapdelta.plans.gaps import segment_gaps
from lapdelta.schemas import SESSION_RAW
from lapdelta.sources.tables import RawTables

SPEED_QUANTILES = [0.5, 0.9, 0.99]
CHANGE_QUANTILES = [0.1, 0.5, 0.9]
KLL_K = 1000
HLL_LG_K = 14


def build_approx_distinct_drivers(raw_laps: DataFrame) -> DataFrame:
    """Estimated distinct driver codes and exact raw row counts per series and season."""
    return raw_laps.groupBy("series", "season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("Driver", HLL_LG_K)).cast("long").alias("distinct_drivers"),
        F.count("*").alias("laps_rows"),
    )


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct drivers per series and season."""
    return build_approx_distinct_drivers(RawTables(spark, root).laps())


def _quantile_rows(sketched: DataFrame, keys: list[str], sketch: str, quantiles: list[float], value: str) -> DataFrame:
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(q).alias("quantile"),
                    F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)).alias(value),
                )
                for q in quantiles
            ]
        )
    )
    return sketched.select(*keys, "_n", cells.alias("_q")).select(*keys, "_q.quantile", "_n", f"_q.{value}")


def build_speed_quantiles(telemetry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile speed per circuit from mergeable per-session sketches."""
    per_session = (
        telemetry.where(nan_to_null("Speed").isNotNull())
        .groupBy(*SESSION_RAW)
        .agg(F.kll_sketch_agg_double("Speed", KLL_K).alias("_sketch"))
    )
    per_circuit = (
        per_session.join(catalog.select(*SESSION_RAW, "circuit_id"), SESSION_RAW)
        .groupBy("circuit_id")
        .agg(F.kll_merge_agg_double("_sketch").alias("_sketch"))
        .withColumn("_n", F.kll_sketch_get_n_double("_sketch"))
    )
    return _quantile_rows(per_circuit, ["circuit_id"], "_sketch", SPEED_QUANTILES, "speed_kph").select(
        "circuit_id", "quantile", F.col("_n").cast("long").alias("samples"), "speed_kph"
    )


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate speed percentiles per circuit over all telemetry."""
    t = RawTables(spark, root)
    return build_speed_quantiles(t.telemetry(), t.sessions())


def build_change_quantiles(fact: DataFrame) -> DataFrame:
    """Spread of per-segment time changes per series and season."""
    sketched = (
        fact.where(F.col("delta_change_seconds").isNotNull())
        .groupBy("series", "season")
        .agg(F.kll_sketch_agg_double("delta_change_seconds", KLL_K).alias("_sketch"))
        .withColumn("_n", F.kll_sketch_get_n_double("_sketch"))
    )
    return _quantile_rows(sketched, ["series", "season"], "_sketch", CHANGE_QUANTILES, "change_seconds").select(
        "series", "season", "quantile", F.col("_n").cast("long").alias("rows"), "change_seconds"
    )


def approx_segment_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of segment time changes per series and season."""
    return build_change_quantiles(segment_gaps(spark, root))


HEAVY_SHARE = 0.05


def build_heavy_hitters(telemetry: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Drivers holding at least ``share`` of all samples, in one pass over the telemetry.

    Counting per driver code is combined map-side, so each task sends one partial
    count per code it saw; the exchange carries codes, not samples, however skewed the
    codes are. The total is the sum of the same partial counts, so there is no second
    scan. Counts are exact, which meets any approximation bound.
    """
    counts = telemetry.groupBy("Driver").agg(F.count("*").alias("estimated_samples"))
    total = F.sum("estimated_samples").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .withColumn("estimated_share", F.col("estimated_samples") / F.col("_n"))
        .where(F.col("estimated_share") >= share)
        .select(F.col("Driver").alias("driver_code"), "estimated_samples", "estimated_share")
    )


def heavy_hitter_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who hold a large share of all telemetry samples."""
    return build_heavy_hitters(RawTables(spark, root).telemetry())


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def build_sampled_session_speed(
    telemetry: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Per-session sample count and mean speed estimated from a Bernoulli sample of rows."""
    return (
        telemetry.sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy(*SESSION_RAW)
        .agg(
            F.round(F.count("*") / F.lit(fraction)).cast("long").alias("estimated_rows"),
            F.avg(nan_to_null("Speed")).alias("mean_speed_kph"),
        )
        .select(*staged_session(), "estimated_rows", "mean_speed_kph")
    )


def sampled_session_speed(spark: SparkSession, root: str) -> DataFrame:
    """Each session's sample count and mean speed estimated from a 1% sample of telemetry."""
    return build_sampled_session_speed(RawTables(spark, root).telemetry())
