"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints are linked when they differ in at most ``max_bits`` bits. The bits are
cut into so few segments that two linked fingerprints differ by at most one bit in one
of them. Every distinct fingerprint is indexed once for each bit of each segment, with that
bit taken out. Linked fingerprints then share an index entry, which an equality join finds,
and the full distance is verified.

Copies with equal fingerprints are one entry. Within an entry, verified links are
followed from member to member, so ``n`` members give at most ``n - 1`` links rather than all
pairs, while every link's two ends still land in the same component. Entries with more
than ``SPLIT_OVER`` members are indexed a second time over the remaining bits in the same
way. After that, so few bits are free that an entry can hold no more than about 2^18
fingerprints, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.operators.components import connected_components
from lapdelta.operators.frequent import join_by_frequency
from lapdelta.sources.workspace import stash

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SPLIT_OVER = 4096


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; zero without words.

    A-Z is lower-cased, and words end at ASCII white space. A bit is set when it is set in
    more than half of the shingles' XXH64 hashes, repeats included. A text with fewer words
    than a shingle holds is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [words[at:] for at in range(min(shingle_words, len(words)))]
    joined = map(b" ".join, zip(*shingles, strict=False)) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column; a null text has no words."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py() or "", shingle_words) for x in texts], pa.int64())

    return fingerprints(text)


def spanning_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links within ``max_bits`` that join the members exactly as all such links would.

    Yields a member and the members reached from it for the first time.
    """
    waiting, frontier = members, []
    while len(waiting):
        if not frontier:
            frontier, waiting = [waiting[0]], waiting[1:]
        member = frontier.pop()
        near = np.bitwise_count(waiting ^ member) <= max_bits
        if near.any():
            reached = waiting[near]
            yield member, reached
            frontier.extend(reached)
            waiting = waiting[~near]


def _link_entries(max_bits: int):
    """A partition function: index entries in order, links between their members out."""

    def link(entry: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        """Links of whole entries; ``entry`` numbers the entry of each member, ascending."""
        starts = np.flatnonzero(np.diff(entry, prepend=-1))
        sizes = np.diff(starts, append=len(entry))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(members[pairs] ^ members[pairs + 1]) <= max_bits]
        a, b = [members[pairs]], [members[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            for member, reached in spanning_links(members[start : start + size], max_bits):
                a.append(np.repeat(member, len(reached)))
                b.append(reached)
        found = np.unique(np.column_stack([np.concatenate(a), np.concatenate(b)]), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            # One contiguous row of key columns and the fingerprint.
            rows = np.column_stack([x.to_numpy(zero_copy_only=False) for x in batch.columns])
            held = rows if held is None else np.concatenate([held, rows])
            changed = (held[1:, :-1] != held[:-1, :-1]).any(axis=1)
            if changed.any():
                last = np.flatnonzero(changed)[-1] + 1  # the last entry may go on in the next batch
                yield link(np.concatenate([[0], np.cumsum(changed[: last - 1])]), held[:last, -1].view(np.uint64))
                held = held[last:]
        if held is not None and len(held):
            changed = (held[1:, :-1] != held[:-1, :-1]).any(axis=1)
            yield link(np.concatenate([[0], np.cumsum(changed)]), np.ascontiguousarray(held[:, -1]).view(np.uint64))

    return partition


def _wildcards(bits: range) -> list[int]:
    """For each bit, the mask of all the others, as signed 64-bit integers."""
    full = sum(1 << bit for bit in bits)
    masks = [full & ~(1 << bit) for bit in bits]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _segments(bits: range, max_bits: int) -> list[range]:
    """``bits`` cut into so few segments that one holds at most one of ``max_bits`` differences."""
    count = max_bits // 2 + 1
    cuts = [bits.start + len(bits) * k // count for k in range(count + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``prints(fingerprint)``.

    They connect the same fingerprints as all links within ``max_bits`` would.
    """
    segments = _segments(range(BITS), max_bits)
    masks = [mask for bits in segments for mask in _wildcards(bits)]
    entries = prints.select("fingerprint").distinct().select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("slot", "variant"),
        "fingerprint",
    )
    # Entries of one member hold no links; most are such.
    shared = entries.withColumn("members", F.count("*").over(Window.partitionBy("slot", "variant"))).where("members > 1")

    # A crowded entry is indexed again over the bits outside its segment.
    again, slot = None, 0
    for bits in segments:
        rest = [other for other in segments if other != bits] or [bits]
        finer = [m for other in rest for part in _segments(other, max_bits) for m in _wildcards(part)]
        variants = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in finer])
        slot += len(bits)
        again = F.when(F.col("slot") < slot, variants) if again is None else again.when(F.col("slot") < slot, variants)
    finer = F.when(F.col("members") > SPLIT_OVER, again).otherwise(F.array(F.lit(0).cast("long")))
    keys = ["slot", "variant", "part", "part_variant"]
    split = shared.select("slot", "variant", F.posexplode(finer).alias("part", "part_variant"), "fingerprint")
    in_order = split.repartition(*keys).sortWithinPartitions(*keys)
    longs = in_order.select(*[F.col(x).cast("long") for x in keys], "fingerprint")
    return longs.mapInArrow(_link_entries(max_bits), "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included. Null and wordless texts have fingerprint zero and are linked like any other.
    Repeated rows keep their own rows, a row without ``doc_id`` still gets its component, and
    an empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    prints = stash(
        documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash"
    )
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(smallest, "root").select("fingerprint", "component_id", "copies")
    return join_by_frequency(prints, components, ["fingerprint"], "copies", F.col("doc_id")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component of near-duplicates, with all its columns.

    Rows that repeat a kept ``doc_id`` are the same document and stay with it.
    """
    found = near_duplicates(documents, shingle_words, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return documents.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
