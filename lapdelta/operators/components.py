"""Connected components of a table of links, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapdelta.sources.workspace import stash


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``; the root is its component's smallest node.

    Each round first hangs a node's larger neighbours on its smallest neighbour, then the
    node itself and its smaller neighbours too. Both steps keep the components and shorten
    paths, so the rounds needed grow with the logarithm of the longest path. It ends when a
    round changes nothing. Minima are pre-aggregated before each shuffle and joined back,
    so a node with very many links does not gather them in one task. Links of a node to
    itself and links with a null end are ignored.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")
    tree = stash(links.where("a != b").select(high, low).distinct(), "links")
    before = None
    while (state := _state(tree)) != before:
        before = state
        both = tree.unionByName(tree.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = both.groupBy("node").agg(F.min("near").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        large = tree.select(F.col("near").alias("node"), F.col("node").alias("far")).join(smallest, "node")
        # A node's own link to its smallest neighbour stays, so no path is cut.
        own = smallest.where("node != least").select("node", F.col("least").alias("near"))
        large = stash(large.select(F.col("far").alias("node"), F.col("least").alias("near")).union(own).distinct(), "links")
        smallest = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(smallest, "node").where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        tree = stash(small.union(smallest.select("node", "least")).distinct(), "links")
    roots = tree.select("near").distinct().select(F.col("near").alias("node"), F.col("near").alias("root"))
    return tree.select("node", F.col("near").alias("root")).union(roots)


def _state(tree: DataFrame) -> tuple:
    """A fingerprint of a link table that does not depend on the order of its rows."""
    mixed = F.xxhash64("node", "near")
    return tuple(tree.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(0xFFFFFFFF))).first())
