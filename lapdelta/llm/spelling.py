"""Group spelling variants: words that differ by one letter, led to the most frequent form.

Words within one edit are found by asymmetric chunks. One word gives its two disjoint halves. One edit
leaves one of them intact, so it occurs in the other word too, at most one place further left or
right. Short halves are shared by very many words, so the half with the edit is cut in two in the same way, and one
of its parts must agree as well. The key of a chunk is thus the word without a quarter. The other word
gives all pieces that such a chunk could match, for each length within one of its own. An
equality join brings them together, and the edit distance is verified.

A word has many chunks and pieces, so a short list of words makes long tables. Spark judges them by the
size of the list's files and would send them whole to the driver and to every task. The joins
therefore ask for a merge.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapdelta.sources.workspace import stash

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is at least this many times as frequent as its variant.
RATIO = 5
QUARTERS = range(4)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def letter_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every longest run of Latin letters in ``text``, A-Z in lower case; none in a null text."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def _key(word: Column, length: Column, quarter: int, shift: Column) -> Column:
    """Hash of ``word`` without a quarter, cut as in a word of ``length`` letters; ``shift`` is how much longer it is."""
    cuts = [F.floor(length * k / 4).cast("int") for k in (quarter, quarter + 1)]
    return F.xxhash64(length, F.lit(quarter), F.substring(word, F.lit(1), cuts[0]), F.substring(word, cuts[1] + shift + 1, length))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs of distinct ``words(word, n)`` within one edit, itself included.

    Words have at least four letters.
    """
    length = F.char_length("word")
    none = F.lit(0)
    chunks = words.select("word", "n", F.explode(F.array(*[_key(F.col("word"), length, q, none) for q in QUARTERS])).alias("key"))
    shifts = words.select("word", "n", F.explode(F.array(F.lit(-1), none, F.lit(1))).alias("shift"))
    pieces = [_key(F.col("word"), length - F.col("shift"), q, F.col("shift")) for q in QUARTERS]
    pieces = shifts.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*pieces)).alias("key"))
    close = F.levenshtein("word", "near", 1).between(0, 1)
    return chunks.join(pieces.hint("merge"), "key").where(close).select("word", "n", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``forms(word, form)`` lead in the end.

    Forms are ever more frequent, so there are no circles. Each round doubles the steps taken.
    """
    reached = stash(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        stepped = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reached = stash(stepped, "forms")


def spelling_variants(
    words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """One row per distinct ``word`` of ``words`` that is long and frequent enough, with the form it is a variant of.

    ``words`` has a row per occurrence. ``n`` counts them and ``n_near`` the other words within one inserted, deleted
    or replaced letter. ``form`` is the most frequent of these (the first in code-point order on a tie) if it
    is at least ``ratio`` times as frequent, with its count as ``form_n``. ``root`` is where forms lead in the end, the word itself if it
    has none. Null words don't count, and an empty table gives an empty result. Other columns are not read.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    near = near_words(stash(counted.where(F.col("n") >= least_count), "words"))
    other = F.when(F.col("near") != F.col("word"), F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    best = near.groupBy("word", "n").agg((F.count("*") - 1).alias("n_near"), F.min(other).alias("best"))
    leads = -F.col("best.minus_n") >= F.col("n") * ratio
    forms = stash(
        best.select(
            "word", "n", "n_near", F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.minus_n")).alias("form_n")
        ),
        "variants",
    )
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
