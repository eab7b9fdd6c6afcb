"""Pack documents into batches of few padding tokens, with optimal length buckets.

A batch pads its documents to one length, so documents of like length belong together. One
aggregation gives the histogram of lengths over all documents. Dynamic programming over it
finds the bucket boundaries with the least padding. Inside a bucket, as many documents
form a batch as fit the token budget at the bucket's padded length.

The histogram has a row per length that occurs, so it grows with the longest document, not with the number of
documents. The best start of a bucket never moves back when its end moves on. Each step therefore halves the
ranges of ends and of possible starts, and no table of all pairs is needed.
Documents are numbered without a global sort: each bucket is dealt to parts of bounded
size by a hash, parts are numbered in parallel, and the sizes of earlier parts are added.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.sources.workspace import stash

BUCKETS = 12
BATCH_TOKENS = 65_536
#: Documents that one task numbers, on average.
PART_ROWS = 20_000

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding in a file of base64 tokens and their ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_length(text: Column, ranks_path: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        encoding = load_ranks(ranks_path)
        return pa.array([len(encoding.encode_ordinary(x.as_py() or "")) for x in texts], pa.int64())

    return lengths(text)


def _add_bucket(before: np.ndarray, padding: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each last row: the least padding with one more bucket at the end, and the row where that starts.

    ``before[i]`` is the least padding of the rows before ``i``, and ``padding(i, j)`` that of rows ``i`` to ``j`` in one bucket.
    """
    least, start = np.zeros(len(before), np.int64), np.zeros(len(before), np.int64)
    first, last = np.array([0]), np.array([len(before) - 1])
    low, high = first, last
    while len(first):
        middle = (first + last) // 2
        widths = np.minimum(high, middle) - low + 1
        offsets = np.cumsum(widths) - widths
        tried = np.arange(widths.sum()) + np.repeat(low - offsets, widths)
        cost = before[tried] + padding(tried, np.repeat(middle, widths))
        least[middle] = np.minimum.reduceat(cost, offsets)
        hits = np.flatnonzero(cost == np.repeat(least[middle], widths))
        best = tried[hits[np.searchsorted(hits, offsets)]]  # the first hit of each range
        start[middle] = best
        left, right = first < middle, middle < last
        first, last = np.concatenate([first[left], middle[right] + 1]), np.concatenate([middle[left] - 1, last[right]])
        low, high = np.concatenate([low[left], best[right]]), np.concatenate([best[left], high[right]])
    return least, start


def bucket_ends(lengths: np.ndarray, documents: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets with the least padding, ascending.

    The histogram has ascending lengths and the number of documents of each.
    """
    if not len(lengths):
        return []
    count, total = np.concatenate([[0], np.cumsum(documents)]), np.concatenate([[0], np.cumsum(documents * lengths)])

    def padding(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return (count[j + 1] - count[i]) * lengths[j] - (total[j + 1] - total[i])

    every = np.arange(len(lengths))
    least, starts = padding(np.zeros_like(every), every), []
    for _ in range(1, buckets):
        least, start = _add_bucket(np.concatenate([[0], least[:-1]]), padding)
        starts.append(start)
    ends, last = [int(lengths[-1])], len(lengths) - 1
    for start in reversed(starts):
        if start[last] == 0:
            break
        last = start[last] - 1
        ends.append(int(lengths[last]))
    return ends[::-1]


def pack(documents: DataFrame, length: Column, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Every row of ``documents`` with its place: ``doc_id``, ``n_tokens``, ``bucket``, ``padded_tokens``, ``batch``, ``slot``.

    ``batch`` counts from zero within a bucket and ``slot`` within a batch. All batches of a bucket
    but its last are full. A document longer than the budget has a batch to itself, whole.
    Empty texts have length zero and are packed too. Repeated rows each get a slot, and
    an empty table gives an empty result. Other columns are not returned.
    """
    sized = stash(documents.select("doc_id", length.alias("n_tokens")), "lengths")
    rows = sized.groupBy("n_tokens").agg(F.count("*").alias("documents")).orderBy("n_tokens").collect()
    lengths, documents = np.array([(x["n_tokens"], x["documents"]) for x in rows], np.int64).reshape(-1, 2).T
    ends = bucket_ends(lengths, documents, buckets) or [1]
    parts = int(documents.sum()) // PART_ROWS + 1

    padded = F.array(*[F.lit(max(1, end)).cast("long") for end in ends])
    bucket = sum(((F.col("n_tokens") > end).cast("int") for end in ends[1:-1]), (F.col("n_tokens") > ends[0]).cast("int"))
    dealt = sized.withColumn("bucket", bucket).withColumn("mixed", F.xxhash64("doc_id", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod("mixed", F.lit(parts)))

    earlier = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("bucket", "part").agg(F.count("*").alias("size"))
    offsets = sizes.select("bucket", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))

    within = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("mixed", "doc_id", "n_tokens"))
    numbered = dealt.withColumn("number", within - 1).join(offsets, ["bucket", "part"])
    number, padded_tokens = F.col("number") + F.col("offset"), F.get(padded, F.col("bucket"))
    fit = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(batch_tokens) / padded_tokens))
    return numbered.select(
        "doc_id",
        "n_tokens",
        "bucket",
        padded_tokens.alias("padded_tokens"),
        F.floor(number / fit).alias("batch"),
        (number % fit).alias("slot"),
    )


def pack_by_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` by their number of tokens under the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents, token_length(F.col("text"), f"{folder}/byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Batches of all documents."""
    return pack_by_tokens(spark.read.parquet(f"{root}/documents.parquet"))
