"""Document fingerprints by consistent weighted sampling, in DataFrame expressions.

A text is the set of its words, each weighted by how often it occurs. For every sample,
each word draws a "gamma" step ``r``, a gamma score ``c`` and an offset ``beta`` from its own hash,
so all texts see the same draws. With weight ``w`` and ``t = floor(ln w / r + beta)``, the word
with the smallest ``ln c - r * (t - beta + 1)`` is the sample, together with ``t``. Two texts
draw the same pair with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.

A fingerprint is ``SAMPLES`` such pairs, hashed to 16 bits each. The share of equal samples of
two fingerprints estimates the similarity, with a standard error of at most 0.09.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
#: Samples that one row computes at a time, so that the generated code stays small enough to compile.
PER_ROW = 8
#: Hex digits of a sample.
DIGITS = 4
WHITE_SPACE = " \t\n\r\f\v"


def _bits(source: Column, shift: int, width: int) -> Column:
    """Uniform number between 0 and 1 from ``width`` bits of a hash."""
    value = F.shiftrightunsigned(source, shift).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
    return (value + F.lit(0.5)) * F.lit(2.0**-width)


def _draw(word: Column, log_weight: Column, sample: Column) -> Column:
    """The word's score in the upper bits of a long, and its hashed ``(word, t)`` in the lower 16."""
    first = F.xxhash64(word, sample)
    second = F.xxhash64(first)
    score = -F.log(_bits(first, 0, 32) * _bits(first, 32, 32))
    step = -F.log(_bits(second, 0, 21) * _bits(second, 21, 21))
    offset = _bits(second, 42, 22)
    level = F.floor(log_weight / step + offset)
    order = F.log(score) - step * (level - offset + F.lit(1.0))
    pair = (F.shiftrightunsigned(second, 24) + level).bitwiseAND(F.lit(0xFFFF).cast("long"))
    return F.shiftleft((order * F.lit(2.0**34)).cast("long"), 16).bitwiseOR(pair)


def weighted_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` (hex) of the text that each key combination holds.

    Rows that share all keys count as one text. Null and blank texts have one fingerprint of
    their own. An empty table gives an empty result. Words are counted per key before any
    sampling, and both aggregations use the partitioning of the input when it is already
    partitioned by some of the keys, so no word is shuffled then.
    """
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE)), r"\s+")
    weights = (
        texts.select(*keys, F.explode(words).alias("word"))
        .select(*keys, F.xxhash64("word").alias("word"))
        .groupBy(*keys, "word")
        .agg(F.count("*").alias("weight"))
    )
    parts = SAMPLES // PER_ROW
    rows = weights.select(
        *keys, "word", F.log("weight").alias("log_weight"), F.explode(F.array(*map(F.lit, range(parts)))).alias("part")
    )
    draws = [
        F.min(_draw(F.col("word"), F.col("log_weight"), F.col("part") * PER_ROW + at)).alias(f"draw_{at}")
        for at in range(PER_ROW)
    ]
    # Four samples fill a long; the longs of all parts meet in one row per text.
    drawn = rows.groupBy(*keys, "part").agg(*draws)
    per_long = 64 // (4 * DIGITS)
    packed = []
    for first in range(0, PER_ROW, per_long):
        value = F.lit(0).cast("long")
        for at in range(first, first + per_long):
            value = F.shiftleft(value, 4 * DIGITS).bitwiseOR(F.col(f"draw_{at}").bitwiseAND(F.lit(0xFFFF).cast("long")))
        packed.append(value)
    chosen = [
        F.max(F.when(F.col("part") == part, value)).alias(f"long_{part}_{at}")
        for part in range(parts)
        for at, value in enumerate(packed)
    ]
    longs = [f"long_{part}_{at}" for part in range(parts) for at in range(len(packed))]
    hexes = [F.lpad(F.lower(F.hex(name)), 16, "0") for name in longs]
    return drawn.groupBy(*keys).agg(*chosen).select(*keys, F.concat(*hexes).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """Share of samples that two fingerprints have in common, from 0 to 1."""
    at = range(1, SAMPLES * DIGITS, DIGITS)
    equal = [(F.substring(left, k, DIGITS) == F.substring(right, k, DIGITS)).cast("int") for k in at]
    total = equal[0]
    for one in equal[1:]:
        total = total + one
    return total / F.lit(float(SAMPLES))
