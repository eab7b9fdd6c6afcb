"""Token ids of a corpus in patched frame-of-reference blocks, written and read by Spark.

The file format is a Parquet table. Documents are range-partitioned by ``doc_id``, so the
files in ascending order hold the ids of all documents in ascending ``doc_id`` order, one
run of ids with no gaps. Each row is a page of whole documents:

- ``shard`` (the partition, ascending), ``page`` (ascending within it), and the documents'
  ``doc_ids`` and ``doc_tokens``;
- the page's ids in blocks of ``BLOCK``. A block stores its minimum in ``block_min`` and
  every id's difference from it, in ``block_bits`` bits each, in ``packed``;
- the width fits ``PERCENTILE`` percent of a block's ids. The few wider differences are
  listed whole in ``patch_at`` (position in the page) and ``patch_value``;
- ``block_start`` is the byte at which each block begins in ``packed``, so a reader can
  unpack any block alone.

Spark's writer commits a task's rows only when the task succeeds, so a lost executor
leaves no partial page behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.llm.units import unit_memo
from lapdelta.sources.workspace import fresh_dir

BLOCK = 128
PERCENTILE = 90
PAGE_TOKENS = 1 << 18
END_ID = 1

PAGE_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("page", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("block_min", pa.list_(pa.int32())),
        ("block_bits", pa.binary()),
        ("block_start", pa.list_(pa.int64())),
        ("packed", pa.binary()),
        ("patch_at", pa.list_(pa.int64())),
        ("patch_value", pa.list_(pa.int32())),
    ]
)
PAGE_COLUMNS = (
    "shard int, page int, doc_ids array<bigint>, doc_tokens array<bigint>, block_min array<int>, block_bits binary, "
    "block_start array<bigint>, packed binary, patch_at array<bigint>, patch_value array<int>"
)


def pack_ids(ids: np.ndarray) -> dict:
    """The block columns of a page for its non-negative 32-bit ids."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], n_blocks * BLOCK - len(ids))]).reshape(n_blocks, BLOCK)
    low = padded.min(axis=1, initial=np.iinfo(np.int32).max)
    rest = (padded - low[:, None]).astype(np.uint32)
    needed = np.frexp(rest.astype(np.float64))[1]
    kth = BLOCK * PERCENTILE // 100 - 1
    bits = np.partition(needed, kth, axis=1)[:, kth] if n_blocks else np.zeros(0, int)
    size = bits * BLOCK // 8
    start = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint8)
    for width in np.unique(bits[bits > 0]):
        own = np.flatnonzero(bits == width)
        low_bytes = rest[own].astype("<u4")[:, :, None].view(np.uint8)
        low_bits = np.unpackbits(low_bytes, axis=2, bitorder="little", count=int(width))
        packed[start[own, None] + np.arange(size[own[0]])] = np.packbits(
            low_bits.reshape(len(own), -1), axis=1, bitorder="little"
        )
    patch_at = np.flatnonzero((needed > bits[:, None]).ravel()[: len(ids)])
    return {
        "block_min": low.astype(np.int32),
        "block_bits": bits.astype(np.uint8).tobytes(),
        "block_start": start,
        "packed": packed.tobytes(),
        "patch_at": patch_at,
        "patch_value": rest.ravel()[patch_at].astype(np.int32),
    }


def unpack_ids(page: dict, n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` stored in the block columns of ``page``."""
    low = np.asarray(page["block_min"], np.int32)
    bits = np.frombuffer(page["block_bits"], np.uint8)
    start = np.asarray(page["block_start"], np.int64)
    packed = np.frombuffer(page["packed"], np.uint8)
    rest = np.zeros((len(low), BLOCK), np.uint32)
    for width in np.unique(bits[bits > 0]):
        own = np.flatnonzero(bits == width)
        stored = packed[start[own, None] + np.arange(int(width) * BLOCK // 8)]
        low_bits = np.unpackbits(stored, axis=1, bitorder="little").reshape(len(own), BLOCK, int(width))
        as_bytes = np.packbits(low_bits, axis=2, bitorder="little")
        whole = np.zeros((len(own), BLOCK, 4), np.uint8)
        whole[:, :, : as_bytes.shape[2]] = as_bytes
        rest[own] = whole.view("<u4")[:, :, 0]
    rest = rest.ravel()
    rest[np.asarray(page["patch_at"], np.int64)] = np.asarray(page["patch_value"], np.int32)
    return (rest.reshape(len(low), BLOCK) + low[:, None]).astype(np.uint32).ravel()[:n_ids]


def write_token_blocks(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the blocks to a new folder ``path``.

    Null texts are empty documents that hold only the end id. Repeated ids follow each
    other in the order of their texts, null ids come first, and an empty table writes no
    pages. Only ``doc_id`` and ``text`` are read.
    """

    def pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, page = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            row = {"shard": shard, "page": page, "doc_ids": doc_ids, "doc_tokens": [len(x) for x in texts]}
            return pa.RecordBatch.from_pylist([row | pack_ids(np.concatenate(texts))], PAGE_SCHEMA)

        for batch in batches:
            encoded = unit_memo(tokenizer_path).encode(x.as_py() or "" for x in batch["text"])
            for doc_id, ids in zip(batch["doc_id"], encoded, strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(np.append(ids, np.int32(end_id)))
                held += len(texts[-1])
                if held >= PAGE_TOKENS:
                    yield close()
                    doc_ids, texts, held, page = [], [], 0, page + 1
        if texts:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pages, PAGE_COLUMNS).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of blocks: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it. ``ids`` holds the document's ids
    as little-endian unsigned 32-bit integers.
    """
    pages = spark.read.schema(PAGE_COLUMNS).parquet(path)

    # A page's first id within its shard, and a shard's first id in the corpus. Both sums
    # run over page or shard sizes alone, not over documents.
    sizes = pages.select("shard", "page", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("shard_start"))
    in_shard = Window.partitionBy("shard").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.select("shard", "page", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("page_start"))
        .join(shards, "shard")
        .select("shard", "page", (F.col("shard_start") + F.col("page_start")).alias("start"))
    )

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page = batch.slice(row, 1).to_pylist()[0]
                sizes = np.asarray(page["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                ids = unpack_ids(page, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(page["doc_ids"], pa.int64()),
                        pa.array(page["start"] + ends - sizes),
                        pa.array(sizes),
                        pa.array([ids[end - n : end].tobytes() for n, end in zip(sizes, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return pages.join(starts, ["shard", "page"]).mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def token_block_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token blocks, read them back, and return each document's place and checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_dir(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/word_bpe_49k.json", path)
    return read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
