"""Exact near-duplicate vectors by a metric range join over pivots.

Cosine similarity of at least ``least`` is a distance of at most ``reach = sqrt(2 - 2 * least)`` between
unit vectors. Every vector belongs to the cell of its nearest pivot. If ``y`` is at home in a cell and
``x`` lies within ``reach`` of ``y``, the triangle inequality says that ``x`` is at most ``reach`` beyond the plane
midway between that cell's pivot and its own nearest one. So copies of ``x`` go to exactly those
cells, and each cell finds all links of its home vectors by itself.

Within a cell, a few of its vectors serve as pivots together: the distance between two vectors' projections on the space
that these span is never more than their own distance. Only pairs whose projections are within ``reach`` are
compared in full.

Equal vectors are one row with a count. A cell's home vectors and its members are dealt to
blocks of bounded size, and each pair of blocks is one group, so no cell is too large for a
task. Groups return counts and a spanning set of links, never all pairs. Links only join
vectors with the same label.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapdelta.operators.components import connected_components
from lapdelta.operators.frequent import join_by_frequency
from lapdelta.sources.workspace import stash

LEAST_COSINE = 0.98
#: Pivots over all labels. They are read by every task, so their number is fixed.
PIVOTS = 64
#: Most rows of a block, on average.
BLOCK_ROWS = 4096
#: Vectors whose span is used to rule out pairs within a cell.
SPAN = 16
#: Share of pairs left by that above which all are compared at once.
MANY = 0.05
#: Similarities this close to the limit are computed again from the stored vectors.
ROUNDING = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a non-empty list column of equal lengths, as doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(pivots: dict[tuple, np.ndarray], reach: float):
    """A partition function: vectors in, one row per cell they belong to out."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist(), strict=True))
            for space in set(spaces):
                own = np.array([at for at, x in enumerate(spaces) if x == space])
                rows = batch.take(pa.array(own))
                home, near = np.zeros(len(own), np.int64), np.ones((len(own), 1), bool)
                if space in pivots:
                    squared = 2 - 2 * _unit(_matrix(rows["embedding"])) @ pivots[space].T
                    home = squared.argmin(axis=1)
                    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots[space] @ pivots[space].T))
                    beyond = squared - squared.min(axis=1, keepdims=True)
                    near = beyond <= 2 * apart[home] * reach + ROUNDING
                row, cell = np.nonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [*rows.take(pa.array(row)).columns, pa.array(cell, pa.int32()), pa.array(cell == home[row])],
                    [*batch.schema.names, "cell", "home"],
                )

    return place


def _links(least: float):
    """A group function: home vectors and members of a pair of blocks in, counts and links out."""

    def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))

    def near(vectors: np.ndarray, unit: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` each of ``rows`` is linked to."""
        if len(rows) > 1 and len(others) > SPAN:
            span = np.linalg.qr(unit[others[:SPAN]].T)[0]
            a, b = unit[rows] @ span, unit[others] @ span
            squared = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
            close = squared <= 2 - 2 * least + ROUNDING
            if close.mean() < MANY:
                i, j = np.nonzero(close)
                close[i, j] = exact(vectors[rows[i]], vectors[others[j]]) >= least
                return close
        cosine = unit[rows] @ unit[others].T
        linked = cosine >= least
        i, j = np.nonzero(np.abs(cosine - least) <= ROUNDING)
        linked[i, j] = exact(vectors[rows[i]], vectors[others[j]]) >= least
        return linked

    def group(table: pa.Table) -> pa.Table:
        vectors, ids = _matrix(table["embedding"]), table["id"].to_numpy()
        copies, as_home = table["copies"].to_numpy(), table["as_home"].to_numpy()
        unit = _unit(vectors)
        homes, members = np.flatnonzero(as_home), np.flatnonzero(~as_home)
        counts, touched = np.zeros(len(homes), np.int64), np.zeros(len(ids), bool)
        for at in range(0, len(homes), 512):
            rows = homes[at : at + 512]
            linked = near(vectors, unit, rows, members)
            counts[at : at + 512] = linked @ copies[members]
            linked &= ids[rows][:, None] != ids[members]
            touched[rows] |= linked.any(axis=1)
            touched[members] |= linked.any(axis=0)

        # Follow links from vector to vector; each is reached once.
        waiting = np.flatnonzero(touched)
        waiting = waiting[np.unique(ids[waiting], return_index=True)[1]]
        frontier, a, b = [], [], []
        while len(waiting):
            if not frontier:
                frontier, waiting = [waiting[0]], waiting[1:]
            start = frontier.pop()
            reached = near(vectors, unit, np.array([start]), waiting)[0]
            a.extend([ids[start]] * int(reached.sum()))
            b.extend(ids[waiting[reached]])
            frontier.extend(waiting[reached])
            waiting = waiting[~reached]
        return pa.table(
            {
                "id": pa.array(np.concatenate([ids[homes], np.array(a, np.int64)])),
                "links": pa.array([*counts.tolist(), *[None] * len(a)], pa.int64()),
                "other": pa.array([*[None] * len(homes), *b], pa.int64()),
            }
        )

    return group


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding, label)`` with its links of cosine ``least`` or more.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and ``kept`` marks that vector. Vectors that are null, empty or zero,
    or hold a null or non-finite component, link with nothing, nor do vectors without a label or of
    different lengths. Repeated rows are vectors of their own, also if they share only their ``vec_id``. A vector without
    ``vec_id`` has links and a component like any other; it is kept only if no vector there has an id. An empty
    table gives an empty result. Other columns are not read.
    """
    usable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    given = vectors.select("vec_id", "embedding", "label")
    classes = given.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # Written once, so these ids stay as they are.
    numbered = classes.withColumn("size", F.size("embedding")).withColumn("id", F.monotonically_increasing_id())
    classes = stash(numbered, "vector-classes")
    points = classes.select("label", "embedding", "id", "copies", "size")

    pivots: dict[tuple, list] = {}
    for row in points.orderBy(F.xxhash64("embedding")).limit(PIVOTS).collect():
        pivots.setdefault((row["label"], row["size"]), []).append(row["embedding"])
    fields = "label int, embedding array<float>, id bigint, copies bigint, size int, cell int, home boolean"
    fields = fields.replace("label int", f"label {classes.schema['label'].dataType.simpleString()}")
    fields = fields.replace("array<float>", classes.schema["embedding"].dataType.simpleString())
    units = {space: _unit(np.array(x, np.float64)) for space, x in pivots.items()}
    placed = stash(points.mapInArrow(_place(units, math.sqrt(2 - 2 * least)), fields), "vector-cells")

    # Deal each cell's home vectors and members to blocks, and every pair of blocks to a group.
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).cast("int").alias("home_blocks"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("member_blocks"),
    )
    dealt = placed.join(blocks.where("home_blocks > 0"), cell)
    number = F.xxhash64("id")
    as_member = dealt.select(
        *cell, "id", "copies", "embedding", F.lit(False).alias("as_home"),
        F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("home_block"),
        F.pmod(number, F.col("member_blocks")).alias("member_block"),
    )
    as_home = dealt.where("home").select(
        *cell, "id", "copies", "embedding", F.lit(True).alias("as_home"),
        F.pmod(number, F.col("home_blocks")).alias("home_block"),
        F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("member_block"),
    )
    groups = as_member.unionByName(as_home).groupBy(*cell, "home_block", "member_block")
    found = stash(groups.applyInArrow(_links(least), "id bigint, links bigint, other bigint"), "vector-links")

    counts = found.where("links is not null").groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    roots = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = classes.join(counts, "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("label", "embedding", "copies", "first_id", "n_links", F.coalesce("root", "id").alias("root"))
    components = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(components, "root").select("label", "embedding", "copies", "n_links", "component_id")
    joined = join_by_frequency(given, known, ["label", "embedding"], "copies", F.col("vec_id"))
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
