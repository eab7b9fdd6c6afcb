"""Ranked lexical search over an index stratified by document length.

A document's score is the sum, over the query's terms, of the term's weight times an impact that depends only on
the term's occurrences ``tf`` in the document and on the document's length normaliser ``m``. The index therefore
groups documents of equal ``m`` into strata and lists, for each term and ``tf``, the documents of the stratum
that hold it. The impact is computed once per list, not per document.

The highest impact of each term in a stratum bounds what any of its documents can score. A search visits
strata in order of these bounds and passes over a stratum for every query whose bound is below the
scores found so far. This never changes a result.

Large strata are dealt to blocks of bounded size, so a common length is no hot spot. Queries are read in
groups of bounded size, each of which is broadcast and runs over the whole index once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapdelta.sources.workspace import stash

TOP = 50
#: Share of the length in the normaliser, in percent.
LENGTH_PERCENT = 50
#: Most documents and words of an index block, on average.
BLOCK_DOCUMENTS = 512
BLOCK_WORDS = 500_000
#: Texts whose terms are held at a time.
COUNTED_ROWS = 256
#: Most queries that are searched at a time, on average.
QUERY_GROUP = 512

# Letters, digits and all bytes of non-ASCII characters stay, A-Z in lower case; the rest separates terms.
_TERM_BYTES = bytes(x if chr(x).isalnum() or x >= 0x80 else 0x20 for x in range(256)).lower()

#: A block of a stratum. List ``k`` holds the documents with ``tfs[k]`` times ``terms[k]``: the next ``sizes[k]`` of ``members``.
INDEX_FIELDS = "m bigint, documents array<bigint>, terms array<binary>, tfs array<bigint>, sizes array<int>, members array<int>"
#: Stands for a null id in the index, so that it sorts last.
NO_ID = (1 << 63) - 1


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included; none for null."""
    return text.translate(_TERM_BYTES).split() if text else []


def count_terms(rows: DataFrame, key: str) -> DataFrame:
    """``key``, number of terms ``n``, distinct ``terms`` and their occurrences ``tfs``, for every row's ``text``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, COUNTED_ROWS) for batch in batches for at in range(0, len(batch), COUNTED_ROWS)):
            counted = [Counter(terms_of(x.as_py())) for x in batch["text"]]
            ends = np.cumsum([0, *map(len, counted)])
            terms = pa.array([term for x in counted for term in x], pa.binary())
            tfs = pa.array([tf for x in counted for tf in x.values()], pa.int64())
            n = pa.array([x.total() for x in counted], pa.int64())
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), x) for x in (terms, tfs)]
            yield pa.RecordBatch.from_arrays([batch["key"], n, *lists], ["key", "n", "terms", "tfs"])

    texts = rows.select(F.col(key).alias("key"), F.col("text").cast("binary").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(count, f"key {kind}, n bigint, terms array<binary>, tfs array<bigint>")


def _posting_lists(table: pa.Table) -> pa.Table:
    """One index row from the term counts of a block of documents of one stratum."""
    table = table.combine_chunks()
    terms, tfs = table["terms"].combine_chunks(), table["tfs"].combine_chunks()
    members = np.repeat(np.arange(len(table), dtype=np.int32), pc.list_value_length(terms).to_numpy())
    coded = terms.flatten().dictionary_encode()
    codes, tfs = coded.indices.to_numpy(), tfs.flatten().to_numpy()
    order = np.lexsort((members, tfs, codes))
    codes, tfs, members = codes[order], tfs[order], members[order]
    starts = np.flatnonzero((np.diff(codes, prepend=-1) != 0) | (np.diff(tfs, prepend=-1) != 0))
    row = {
        "m": table["m"][:1],
        "documents": table["key"].combine_chunks(),
        "terms": coded.dictionary.take(pa.array(codes[starts])),
        "tfs": pa.array(tfs[starts]),
        "sizes": pa.array(np.diff(starts, append=len(codes)), pa.int32()),
        "members": pa.array(members),
    }
    one = {name: x if name == "m" else pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in row.items()}
    return pa.table(one)


@dataclass(frozen=True)
class LexicalIndex:
    """Posting lists in blocks of documents of equal length, and the number of documents with a term."""

    blocks: DataFrame
    documents: int


def build_index(documents: DataFrame) -> LexicalIndex:
    """Index the whole ``text`` of every row of ``documents(doc_id, text)``.

    Documents without a term are in no list and don't count. Repeated rows are documents of their own.
    """
    ids = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    counted = stash(count_terms(ids, "doc_id").where("n > 0"), "terms")
    total = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    relative = F.expr(f"({LENGTH_PERCENT} * n * {total['documents']}L) div {total['terms'] or 1}L")
    counted = counted.withColumn("m", F.lit(100 - LENGTH_PERCENT) + relative)

    parts = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_WORDS)).alias("parts")
    # Each stratum needs documents of another length, so `d` documents have fewer than 10 * sqrt(d) + 1 strata.
    dealt = counted.join(F.broadcast(counted.groupBy("m").agg(parts)), "m").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    blocks = dealt.select("key", "m", "part", "terms", "tfs").groupBy("m", "part").applyInArrow(_posting_lists, INDEX_FIELDS)
    return LexicalIndex(stash(blocks, "lexical-index"), total["documents"])


class _Best:
    """The highest scores of one query so far, equal ones by document."""

    def __init__(self, top: int) -> None:
        self.top, self.least = top, 1
        self.scores, self.documents = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        high = scores >= self.least
        if high.any():
            scores, documents = np.concatenate([self.scores, scores[high]]), np.concatenate([self.documents, documents[high]])
            order = np.lexsort((documents, -scores))[: self.top]
            self.scores, self.documents = scores[order], documents[order]
            if len(order) == self.top:
                self.least = int(self.scores[-1])


def _visit(queries: list[list[tuple[bytes, int]]], top: int):
    """A partition function: index blocks in, the best documents of each of ``queries`` out."""
    vocabulary = sorted({term for query in queries for term, _ in query})
    place = {term: at for at, term in enumerate(vocabulary)}
    query_terms = [np.array([place[term] for term, _ in query], np.int64) for query in queries]
    query_weights = [np.array([weight for _, weight in query], np.int64) for query in queries]
    starts = np.cumsum([0, *map(len, queries[:-1])])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_set = pa.array(vocabulary, pa.binary())
        all_terms, all_weights = np.concatenate(query_terms), np.concatenate(query_weights)
        best = [_Best(top) for _ in queries]
        for batch in batches:
            blocks = []
            for at in range(len(batch)):
                known = pc.fill_null(pc.index_in(batch["terms"][at].values, value_set), -1).to_numpy()
                tfs = batch["tfs"][at].values.to_numpy()
                impacts = 1_000_000_000 * tfs // (1000 * tfs + 20 * batch["m"][at].as_py())
                highest = np.zeros(len(vocabulary), np.int64)
                np.maximum.at(highest, known[known >= 0], impacts[known >= 0])
                blocks.append((np.add.reduceat(highest[all_terms] * all_weights, starts), at, known, impacts))
            for bounds, at, known, impacts in sorted(blocks, key=lambda block: -int(block[0].max())):
                open_queries = [k for k, bound in enumerate(bounds.tolist()) if bound >= best[k].least]
                if not open_queries:
                    continue
                documents = batch["documents"][at].values.to_numpy()
                sizes, members = batch["sizes"][at].values.to_numpy(), batch["members"][at].values.to_numpy()
                present, row = np.unique(known, return_inverse=True)  # terms of no query share the first row, if any
                scored = np.zeros((len(present), len(documents)), np.int64)
                scored[np.repeat(row, sizes), members] = np.repeat(np.where(known >= 0, impacts, 0), sizes)
                rows = np.full(len(vocabulary), -1)
                rows[present[present >= 0]] = np.flatnonzero(present >= 0)
                for k in open_queries:
                    held = rows[query_terms[k]]
                    best[k].add(query_weights[k][held >= 0] @ scored[held[held >= 0]], documents)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best)), [len(x.scores) for x in best]), pa.int32()),
                pa.array(np.concatenate([x.documents for x in best])),
                pa.array(np.concatenate([x.scores for x in best])),
            ],
            ["query", "document", "score"],
        )

    return search


def search(index: LexicalIndex, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query of ``queries(item_id, text)``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Ranks count from 1, with equal scores in order of ``doc_id``, a null one last. Only scores above 0 count,
    so a query without a term that any document holds has no rows. Rows that share an ``item_id`` are one query. Repeated
    documents are ranked one by one. Other columns are not read.
    """
    spark = queries.sparkSession
    terms = count_terms(queries, "item_id").select(F.col("key").alias("item_id"), F.explode("terms").alias("term")).distinct()
    terms = stash(terms, "query-terms")
    lists = index.blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).select("list.terms", "list.sizes")
    lists = lists.join(terms.select(F.col("term").alias("terms")).distinct(), "terms")
    held = lists.groupBy(F.col("terms").alias("term")).agg(F.sum("sizes").alias("df"))
    rarity = F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("df") + 1))
    weighed = stash(terms.join(held, "term").withColumn("weight", F.floor(1000 * rarity)).drop("df"), "query-weights")

    groups = -(-weighed.select("item_id").distinct().count() // QUERY_GROUP)
    item = T.StructField("item_id", queries.schema["item_id"].dataType)
    schema = "rank int, document bigint, score bigint"
    found = spark.createDataFrame([], schema).select(F.lit(None).cast(item.dataType).alias("item_id"), "*")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "document")
    for group in range(groups):
        wanted: dict = {}
        for row in weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            wanted.setdefault(row["item_id"], []).append((bytes(row["term"]), row["weight"]))
        if wanted:
            ids = spark.createDataFrame(list(enumerate(wanted)), T.StructType([T.StructField("query", T.IntegerType()), item]))
            hits = index.blocks.mapInArrow(_visit(list(wanted.values()), top), "query int, document bigint, score bigint")
            best = hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            found = found.unionByName(best.join(F.broadcast(ids), "query").drop("query"))
    return found.select("item_id", "rank", F.nullif("document", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(build_index(spark.read.parquet(f"{root}/documents.parquet")), spark.read.parquet(f"{root}/benchmark.parquet"))
