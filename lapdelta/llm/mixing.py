"""Mix documents so that each source has its target share of words.

Sources share a number of words by weight, but none gives more than ``most`` times what it has; what
it can't take goes to the others. Sainte-Laguë apportionment turns these targets into whole
blocks of equal size: the next block always goes to the source with the highest quotient
``wanted / (2 * blocks so far + 1)``.

A source's documents are dealt to shards of bounded size by a seeded hash, so a source that holds a third
of the corpus is spread over many tasks. Its blocks are apportioned to its shards in the same way. In
each shard the seed also orders the documents, and the shard gives the first blocks in that order. Only
the document at the last block's end is taken in part. Blocks beyond the source's size are
whole further passes over it.

All windows over sources or shards run on one row per source or shard, not on documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.sources.workspace import stash

#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a multiple of all words there are.
SHARE = 1.5
#: How often a document may be taken.
MOST = 2
#: Words of a block and, on average, of a shard.
BLOCK_WORDS = 64
SHARD_WORDS = 500_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST
) -> DataFrame:
    """One row per source of ``sizes(source, size)``: ``place``, ``source``, ``source_size`` and ``target``.

    Sources are weighed in the order of their names' code points, a null name last. Targets add up to
    ``share`` times all sizes, as far as ``most`` allows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("place", F.row_number().over(by_name))
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    sources = sources.withColumn("weight", F.get(cycle, (F.col("place") - 1) % len(weights)))

    # Words per unit of weight rise evenly until everything is handed out. Sources that are small for their
    # weight are full first. Were exactly the first k of them full, the others would share the rest; the level
    # reached is the highest of these, over all k.
    full = F.col("source_size") * F.lit(float(most))
    by_full = Window.orderBy(full / F.col("weight"), "place")
    before = F.coalesce(F.sum(full).over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) * F.lit(share) - before) / open_weight)
    target = F.least(full, F.max("level").over(everything) * F.col("weight"))
    return levels.select("place", "source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str, room: str) -> DataFrame:
    """``group``, ``party`` and its ``quota`` of the group's ``seats``, by highest quotients ``votes / (2 * k + 1)``.

    No party gets more than its ``room``. ``votes`` are positive, and neither they nor the seats exceed the room.
    Ties go to more votes, then to the smaller party. Most seats are certain: with ``n``
    parties, rounding leaves at most ``n`` open. Only the quotients of those are compared.
    """
    everyone = Window.partitionBy(*group)
    members, total = F.count("*").over(everyone), F.sum(votes).over(everyone)
    certain = F.floor(F.col(votes) * (F.col(seats) - members / 2) / total + F.lit(0.5))
    contested = F.ceil(F.col(votes) * members / total) + 1
    rows = parties.select(*group, party, votes, seats, room, certain.alias("certain"), contested.alias("contested"))
    rows = rows.withColumn("certain", F.greatest(F.lit(0), "certain"))
    # Row 0 of a party stands for all its certain seats and always wins.
    last = F.least(F.col(room) - F.col("certain"), F.col("contested"))
    rows = rows.withColumn("left", F.col(seats) - F.sum("certain").over(everyone))
    rows = rows.withColumn("members", F.count("*").over(everyone)).withColumn("next", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    quotient = F.when(F.col("next") > 0, F.col(votes) / (2 * (F.col("certain") + F.col("next")) - 1)).otherwise(float("inf"))
    by_quotient = Window.partitionBy(*group).orderBy(quotient.desc(), F.col(votes).desc(), party)
    won = rows.withColumn("rank", F.row_number().over(by_quotient)).where(F.col("rank") <= F.col("members") + F.col("left"))
    return won.groupBy(*group, party).agg((F.max("certain") + F.max("next")).alias("quota"))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST,
    seed: int = 0,
) -> DataFrame:
    """Every row of ``documents`` with the words that the mix takes from it.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted from the source) and
    ``taken``, which counts repeats and is at most ``most`` times ``size``. Null and blank texts have size 0 and
    give nothing. A null source is a source of its own. Repeated rows are documents of their own, and rows that share
    only an id are told apart by their texts. An empty table gives an empty result. The same
    rows and seed give the same mix, in whatever order or partitions they come. Other columns are not read.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    sizes = stash(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw), "sizes")
    targets = stash(source_targets(sizes, weights, share, most), "targets")
    named = targets.withColumnRenamed("source", "name")
    shard = F.pmod("draw", F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)))
    dealt = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", shard).drop("name")

    shards = dealt.groupBy("place", "shard").agg(F.sum("size").alias("words")).where("words > 0")
    blocks = F.greatest(F.lit(1), F.round(F.col("words") / BLOCK_WORDS)).cast("long")
    shards = stash(shards.withColumn("blocks", blocks), "shards")

    sources = shards.groupBy("place").agg(F.sum("blocks").alias("source_blocks")).join(targets, "place")
    sources = sources.withColumn("wanted", F.col("source_blocks") * F.col("target") / F.col("source_size"))
    sources = sources.withColumn("seats", F.round(F.sum("wanted").over(Window.partitionBy())).cast("long"))
    sources = sources.withColumn("room", F.col("source_blocks") * most)
    quotas = apportion(sources.where("wanted > 0"), [], "place", "wanted", "seats", "room").join(sources, "place")
    quotas = quotas.select(
        "place", F.floor(F.col("quota") / F.col("source_blocks")).alias("passes"), (F.col("quota") % F.col("source_blocks")).alias("rest")
    )
    owing = shards.join(quotas, "place")
    chosen = apportion(owing, ["place"], "shard", "blocks", "rest", "blocks").join(owing, ["place", "shard"])
    ends = chosen.select("place", "shard", "passes", F.round(F.col("quota") * F.col("words") / F.col("blocks")).cast("long").alias("end"))

    in_order = Window.partitionBy("place", "shard").orderBy("draw", "doc_id", "size")
    start = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = dealt.withColumn("start", start).join(ends, ["place", "shard"], "left")
    part = F.least(F.col("size"), F.greatest(F.lit(0), F.col("end") - F.col("start")))
    taken = F.coalesce(F.col("passes") * F.col("size") + part, F.lit(0)).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"))
