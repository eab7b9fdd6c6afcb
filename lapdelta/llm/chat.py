"""Format conversations for chat training, and read formatted conversations back.

A conversation's turns are collected as structs and sorted. Adjacent turns of one role become one
block, so a template that alternates roles also fits raw logs::

    <turn user>first text<and>second text</turn>
    <turn assistant>answer</turn>

Texts and roles are escaped: a backslash becomes ``\\b``, ``<`` becomes ``\\l`` and ``>`` becomes ``\\g``.
So no text can close a turn or open another, and every text can be read back exactly.

The result also comes cut in pieces, each marked as learned or not. Only the texts of the
learned role count for the loss, never the markers. All work is done in DataFrame expressions,
in time linear in a conversation's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
CLOSE = "</turn>\n"
AND = "<and>"
#: Order matters in one direction: the backslash is escaped first and read back last.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    """``text`` without any character that the template's markers use; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    ``formatted`` is the conversation in the template. ``pieces`` holds the same text cut into
    ``(text, learned)``. Turns without a number come last; turns with equal numbers are ordered
    by role and text, and repeated rows all stay. A null role or text is empty. Rows with a
    null ``conv_id`` form one conversation. Other columns are not read.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text")
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    last = F.size("turns") - 1

    def opens_block(at: Column) -> Column:
        return (at == 0) | (F.get("turns", at)["role"] != F.get("turns", at - 1)["role"])

    starts = ordered.withColumn("starts", F.filter(F.sequence(F.lit(0), last), opens_block))

    def block(start: Column, number: Column) -> Column:
        own = F.slice("turns", start + 1, F.coalesce(F.get("starts", number + 1), F.size("turns")) - start)
        return F.struct(F.get("turns", start)["role"].alias("role"), F.transform(own, lambda x: x["text"]).alias("texts"))

    blocks = starts.select("conv_id", F.transform("starts", block).alias("blocks"))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def block_pieces(block: Column) -> Column:
        learned = block["role"] == learned_role
        texts = F.transform(
            block["texts"],
            lambda text, at: F.array(piece(F.when(at > 0, AND).otherwise(""), F.lit(False)), piece(text, learned)),
        )
        opening = piece(F.concat(F.lit("<turn "), block["role"], F.lit(">")), F.lit(False))
        return F.concat(F.array(opening), F.flatten(texts), F.array(piece(F.lit(CLOSE), F.lit(False))))

    pieces = blocks.select("conv_id", F.flatten(F.transform("blocks", block_pieces)).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``, merged turns apart again."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring_index(block, ">", 1), "<turn ", -1))
        body = F.substring(block, F.instr(block, ">") + 1, F.length(block))
        return F.transform(F.split(body, AND), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(pieces: Column) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda x: x["learned"]), lambda x: unescape(x["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the result, one row per conversation."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("pieces")).alias("learned")
    )
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
