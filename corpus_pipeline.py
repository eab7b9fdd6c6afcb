"""A corpus from raw documents to padded batches, in four stages.

Each stage takes what the one before it kept. All but the last return the columns of the
documents table. Every stage's result is written once, so a lost executor costs no more than
the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapdelta.llm.line_dedup import deduplicate_lines
from lapdelta.llm.packing import pack_by_tokens
from lapdelta.llm.quality import keep_good
from lapdelta.llm.simhash import keep_first
from lapdelta.sources.workspace import settle


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with all their columns.

    Null and empty texts are scored alike, and repeated rows stay or go together. An empty table stays empty.
    """
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without later copies of repeated line runs in ``text`` and with ``n_chars`` as it is now.

    Null and empty texts stay as they are. Rows that repeat both id and text count as one document.
    """
    return deduplicate_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    All texts without words are one group. Rows that repeat a kept id stay with it.
    """
    return keep_first(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A batch and a slot for every row, those with null or empty texts included."""
    return pack_by_tokens(docs)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result.

    Once a stage's result is written, the work folders made for it are deleted, the stage before it included.
    """

    def after(count: int) -> DataFrame:
        if count == 0:
            return spark.read.parquet(f"{sf_dir}/documents.parquet")
        stage = STAGES[count - 1][1]
        return settle(spark, lambda: stage(spark, after(count - 1), sf_dir), "pipeline")

    return STAGES[-1][1](spark, after(len(STAGES) - 1), sf_dir)
