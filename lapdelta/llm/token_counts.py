"""Exact token counts of whole texts, with huge documents encoded in overlapping chunks.

A document longer than ``CHUNK_CHARS`` is cut into chunks that overlap. Each chunk is
encoded with the character offsets of its tokens. Two neighbouring chunks are spliced at
a position in their overlap where a word ends and both encodings start a token. Text
before such a position cannot change the tokens after it, and text after it cannot change
the tokens before it (see ``units``), so the spliced tokens are those of the whole text.
When an overlap holds no such position, for example inside a very long unbroken string,
the overlap is doubled until one is found or the chunks become one.

Memory is bounded by one chunk's encoding, not by the document's.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapdelta.llm.units import WORD_END, load_tokenizer, unit_memo

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
DEFAULT_LIMIT = 512


def splice_point(text: str, left: set[int], right: set[int], begin: int, end: int) -> int | None:
    """First position in ``[begin, end)`` where a word ends and both encodings start a token."""
    for found in WORD_END.finditer(text, max(begin, 1), end):
        if found.start() in left and found.start() in right:
            return found.start()
    return None


def count_in_chunks(encode, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoding at most a chunk and its overlap at a time.

    ``encode(part)`` returns the start offset of every token of ``part``, in order.
    """
    begin, end = 0, min(chunk, len(text))
    left = encode(text[:end])
    total = 0
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            stop = min(len(text), end + max(chunk, width))
            right = [start + at for at in encode(text[start:stop])]
            point = splice_point(text, set(left), set(right), start, end) if start > begin else None
            if point is not None or start == begin:
                break
            width *= 2
        if point is None:  # the wider chunk starts where the last one did and replaces it
            left = right
        else:
            total += sum(at < point for at in left)
            left = [at for at in right if at >= point]
            begin = point
        end = stop
    return total + len(left)


def count_tokens(texts: list[str], tokenizer_path: str) -> list[int]:
    """Number of tokens of each text."""
    tokenizer = load_tokenizer(tokenizer_path)

    def starts(part: str) -> list[int]:
        return [at for at, _ in tokenizer.encode(part, add_special_tokens=False).offsets]

    short = unit_memo(tokenizer_path).encode("" if len(x) > CHUNK_CHARS else x for x in texts)
    return [len(ids) if len(x) <= CHUNK_CHARS else count_in_chunks(starts, x) for x, ids in zip(texts, short, strict=True)]


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none.

    ``tokenizer_path`` must be readable on every executor. No special tokens are added;
    special strings inside a text count as the tokenizer's default treats them.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens([x.as_py() or "" for x in texts], tokenizer_path), pa.int64())

    return counted(text)


def count_document_tokens(documents: DataFrame, tokenizer_path: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether it is over ``limit``.

    Null texts count as empty. Repeated rows and repeated or null ids each keep their own
    row, and an empty table gives an empty result. Columns besides ``doc_id`` and ``text``
    are not read, so their names do not matter.
    """
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return count_document_tokens(documents, f"{folder}/byte_bpe_50k.json")
