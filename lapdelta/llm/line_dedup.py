"""Delete later copies of repeated runs of lines, found with a suffix array over line ids.

Texts are sequences of line ids. A suffix array sorts all positions by the lines that
follow them. It is built by prefix doubling: positions are ranked by their first line, then by
their first two lines (the rank of a position and the rank one line further), then four,
and so on. Positions with equal ranks are an interval of the array with that many lines in
common. Only equality matters here, so the rank of an interval is its first position in
corpus order, which is also the copy that stays. Positions whose next line occurs
nowhere else are alone in their interval and leave the work at once.

A run is deleted where it is a later copy and has at least ``min_words`` words. Every
line has a word, so ``min_words`` lines are deep enough: a deeper interval lies inside these.
For each position, the shortest runs that reach ``min_words`` are looked up in the ranks
of the two overlapping powers of two that cover them. Together they cover every maximal
run that is long enough, line by line.

Everything is DataFrame expressions. Minima are pre-aggregated before each shuffle. They are joined back to the
most common lines by broadcast, so a line that a third of all documents share is never gathered
in one task.

``repeated_runs`` lists the runs themselves, however short: the longest series of later copies whose first
copies follow each other in one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapdelta.operators.frequent import join_by_frequency
from lapdelta.sources.workspace import stash

MIN_WORDS = 10

#: A document row: its id, and a hash of its text that tells rows with the same id apart.
ROW = ["doc_id", "text_hash"]


def _with_rank(runs: DataFrame, key: list[str], rank: str) -> DataFrame:
    """``runs`` that share ``key`` with another position, with the first of these positions as ``rank``."""
    first = runs.groupBy(*key).agg(F.min("position").alias(rank), F.count("*").alias("copies")).where("copies > 1")
    return join_by_frequency(runs, first, key, "copies", F.col("position")).where(F.col(rank).isNotNull())


def _line_table(documents: DataFrame) -> DataFrame:
    """One row per line that is not blank: its document row, number, place in the text, id and words."""
    numbered = F.transform(F.split("text", "\n"), lambda content, at: F.struct(at.alias("at"), content.alias("content")))
    filled = F.filter(numbered, lambda line: line["content"].rlike(r"\S"))
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(filled).alias("line", "own")).select(
        *ROW,
        "line",
        "own.at",
        F.xxhash64("own.content").alias("line_id"),
        F.xxhash64(F.lit("\n"), "own.content").alias("line_check"),
        F.regexp_count("own.content", F.lit(r"\S+")).alias("words"),
        F.struct(*ROW, "line").alias("position"),
    )


def later_copies(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text_hash, at)`` of every line in a later copy of a run of ``min_words`` or more words.

    ``at`` is the line's place in its text, from zero. Earlier means a smaller ``doc_id``,
    then an earlier line.
    """
    lines = _with_rank(_line_table(documents), ["line_id", "line_check"], "rank_1")
    ranked = stash(lines.drop("line_id", "line_check"), "lines")

    # Each step looks up the rank `depth` lines further on. A null means that the lines so
    # far are followed by one that occurs once, or by the end of the document.
    by_line = Window.partitionBy(*ROW).orderBy("line")
    depth = 1
    while 2 * depth <= min_words:
        further = F.max(f"rank_{depth}").over(by_line.rangeBetween(depth, depth))
        pairs = ranked.withColumn("further", further)
        deeper = _with_rank(pairs.where("further is not null"), [f"rank_{depth}", "further"], f"rank_{2 * depth}")
        ranks = deeper.select("position", f"rank_{2 * depth}")
        ranked = stash(ranked.join(ranks, "position", "left"), "lines")
        depth *= 2

    # The repeated lines that follow a position without a gap, itself included.
    levels = [1 << k for k in range(depth.bit_length())]
    lookup = F.struct("line", "at", "words", *[f"rank_{k}" for k in levels])
    follow = F.array_sort(F.collect_set(lookup).over(by_line.rangeBetween(0, min_words - 1)))
    runs = ranked.select(*ROW, "line", "position", follow.alias("follow")).select(
        *ROW, "line", "position", "follow", F.explode(_long_enough(F.col("follow"), F.col("line"), min_words)).alias("length")
    )
    head, tail = F.lit(None), F.lit(None)
    for level in levels:  # the last level that fits wins
        fits = F.col("length") >= level
        head = F.when(fits & (F.col("length") < 2 * level), F.col("follow")[0][f"rank_{level}"]).otherwise(head)
        last = F.get("follow", F.col("length") - level)[f"rank_{level}"]
        tail = F.when(fits & (F.col("length") < 2 * level), last).otherwise(tail)
    at = F.slice("follow.at", 1, F.col("length")).alias("at")
    runs = runs.select(*ROW, "position", at, "length", head.alias("head"), tail.alias("tail"))
    copies = _with_rank(runs.where("head is not null and tail is not null"), ["length", "head", "tail"], "first")
    return copies.where("position != first").select(*ROW, F.explode("at").alias("at")).distinct()


def _long_enough(follow: Column, line: Column, min_words: int) -> Column:
    """Lengths of the runs from the first element of ``follow`` that are worth looking up.

    These are the shortest run with ``min_words`` words, and longer ones as long as they
    would fall short without their first line.
    """
    lengths = F.sequence(F.lit(1), F.size(follow))

    def words(length: Column) -> Column:
        return F.aggregate(F.slice(follow, 1, length), F.lit(0), lambda total, x: total + x["words"])

    def wanted(length: Column) -> Column:
        enough = words(length) >= min_words
        shortest = words(length - 1) < min_words
        needs_first = words(length) - follow[0]["words"] < min_words
        no_gap = F.get(follow, length - 1)["line"] == line + length - 1
        return no_gap & enough & (shortest | needs_first)

    return F.filter(lengths, wanted)


def delete_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut out of ``text``.

    All rows and columns stay. Texts without such a run are untouched, null and blank
    ones included; a text that is nothing but later copies becomes empty. Blank lines are
    no part of a run and stay where text is left. Rows that repeat both id and text
    count as one document and share its decisions. A null id comes before all others.
    """
    cut = later_copies(documents, min_words).groupBy(*ROW).agg(F.collect_set("at").alias("cut"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = rows.join(cut, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")

    lines = joined.select("row", "cut", F.when(F.col("cut").isNotNull(), F.split("row.text", "\n")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    left = lines.select("row", "cut", F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n").alias("left"))
    text = F.when(F.col("cut").isNull(), F.col("row.text")).when(F.col("left").rlike(r"\S"), F.col("left")).otherwise("")
    return left.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without later copies of repeated line runs, with ``n_chars`` as it is now."""
    return delete_repeated_lines(documents).withColumn("n_chars", F.length("text").cast("long"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return deduplicate_lines(spark.read.parquet(f"{root}/documents.parquet"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Every repeated run of lines in ``documents(doc_id, text)`` with the document that keeps its first copy.

    Lines are numbered from 1 without empty ones, and are equal only if they are identical. The first of equal lines, by
    ``doc_id`` and number, is kept, and all later ones are repeated. A run is the longest series of them whose first
    copies are consecutive lines of one document too. There is no least length. Returns ``doc_id``, ``first_line``,
    ``line_count``, ``kept_doc_id``, ``kept_first_line`` and ``run_text``. Null texts have no lines. Rows that
    share their id and text count as one document. A null id comes before all others. Other columns are not read.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.filter(F.split("text", "\n"), lambda x: x != "").alias("lines"))
    each = texts.select(*ROW, F.posexplode("lines").alias("at", "content"))
    lines = each.select(
        *ROW,
        (F.col("at") + 1).alias("line"),
        F.xxhash64("content").alias("line_id"),
        F.xxhash64(F.lit("\n"), "content").alias("line_check"),
        F.struct(*ROW, (F.col("at") + 1).alias("line")).alias("position"),
    )
    copies = _with_rank(lines, ["line_id", "line_check"], "first").where("position != first").select(*ROW, "line", "first").distinct()

    # A line goes on with the run of the line before it if both their first copies follow each other.
    by_line = Window.partitionBy(*ROW).orderBy("line")
    expected = F.lag(F.struct("first.doc_id", "first.text_hash", (F.col("first.line") + 1).alias("line"), F.col("line") + 1)).over(by_line)
    current = F.struct("first.doc_id", "first.text_hash", "first.line", "line")
    runs = copies.withColumn("new", (~expected.eqNullSafe(current)).cast("int")).withColumn("run", F.sum("new").over(by_line))
    runs = runs.groupBy(*ROW, "run").agg(F.min("line").alias("first_line"), F.count("*").cast("int").alias("line_count"), F.min("first").alias("kept"))

    found = runs.groupBy(*ROW).agg(F.collect_list(F.struct("first_line", "line_count", "kept")).alias("runs"))
    held = texts.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "lines")
    joined = held.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    return joined.select("doc_id", "lines", F.inline("runs")).select(
        "doc_id",
        "first_line",
        "line_count",
        F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.line").alias("kept_first_line"),
        F.array_join(F.slice("lines", F.col("first_line"), F.col("line_count")), "\n").alias("run_text"),
    )


def line_dedup_runs(spark: SparkSession, root: str) -> DataFrame:
    """All repeated line runs of all documents."""
    return repeated_runs(spark.read.parquet(f"{root}/documents.parquet"))
