"""Byte-pair encoding by longest matches with backtracking, and decoding by offsets.

The encoder never merges. An Aho-Corasick automaton over the vocabulary finds every token
that occurs in a word. From left to right, the encoder takes the longest token that may
follow the previous one, and steps back when none fits. Two tokens may stand side by side
exactly when merging their joined text would yield the same two tokens again; that answer
comes from a table filled on first use. A position that failed once is never tried again,
so the work is linear in the word. The one sequence in which all neighbours are compatible
is the one that merging gives.

The decoder keeps the text of all tokens in one byte string with an offset per id, and
copies the slices of a whole batch of ids at once.

The supported files hold a vocabulary with word ends: text is lower-cased, white space
only separates words, and the last piece of a word carries an end mark.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pieces, and token pairs, whose answers a worker remembers.
MEMO = 1 << 19
#: Longer pieces are not remembered: they hardly ever come again.
LONG_PIECE = 64

#: Stands for the end mark inside the automaton; no byte of a text maps to it.
END = "\0"


def byte_letters() -> list[str]:
    """The visible letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves. The other bytes take the letters
    from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairTable:
    """Which tokens may stand side by side, from the merges that built them."""

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int]) -> None:
        #: The merge that makes each token, and its rank: earlier merges happen first.
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in merges}
        self.made = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.rank = {token: rank for rank, token in self.made.values()}
        self.compatible = lru_cache(maxsize=MEMO)(self._compatible)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before the merges that built the tokens.

        The border sees ever smaller tokens when the last merges on both sides are undone,
        latest first. A merge across it that ranks before the one just undone would have
        happened first and destroyed the pair.
        """
        undone = len(self.made)
        while True:
            across = self.made.get((left, right))
            if across and across[0] < undone:
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            # Equal merges happen from left to right: inside the left token, across, inside
            # the right one. So the right token is undone first, and an equal merge across
            # the border comes before it.
            if left_rank > right_rank:
                undone, left = left_rank, self.parts[left][1]
            else:
                undone, right = right_rank + 1, self.parts[right][0]


class Codec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.letters = dict(enumerate(byte_letters()))
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.find_special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.find_pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

        merges = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in model["merges"]]
        self.pairs = PairTable(merges, ids)
        reachable = {*self.pairs.rank}
        spelled = {}
        for token, number in ids.items():
            body = token.removesuffix(suffix) if token != suffix else token
            if number in reachable or len(body) == 1:
                spelled[body + END * (body != token)] = number
        self.automaton = ahocorasick.Automaton()
        #: For each token, the length and id of the longest other token that it starts with.
        self.shorter: dict[int, tuple[int, int] | None] = {}
        for spelling, number in spelled.items():
            self.automaton.add_word(spelling, (len(spelling), number))
            sizes = (n for n in range(len(spelling) - 1, 0, -1) if spelling[:n] in spelled)
            size = next(sizes, 0)
            self.shorter[number] = (size, spelled[spelling[:size]]) if size else None
        self.automaton.make_automaton()
        self.piece_ids = lru_cache(maxsize=MEMO)(self.encode_piece)

        texts = [""] * (max(chain(ids.values(), self.special.values())) + 1)
        for token, number in chain(ids.items(), self.special.items()):
            texts[number] = token
        stored = [f"{x} ".encode() for x in texts]
        self.token_bytes = np.frombuffer(b"".join(stored), np.uint8)
        self.token_offset = np.concatenate([[0], np.cumsum([len(x) for x in stored])])

    # Ids travel as the bytes of 32-bit integers: quick to join, and nothing for Python's
    # garbage collector to visit among the remembered answers.

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one lower-cased piece of a word, by longest matches with backtracking."""
        word = piece.encode().decode("latin-1").translate(self.letters) + END
        # Matches are found in the order of their ends, so the last from a position is its longest.
        longest: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for last, match in self.automaton.iter(word):
            longest[last - match[0] + 1] = match

        compatible, shorter = self.pairs.compatible, self.shorter
        tokens: list[int] = []
        starts: list[int] = []
        dead = bytearray(len(word) + 1)
        at, match = 0, longest[0]
        while at < len(word):
            while match and (dead[at + match[0]] or (tokens and not compatible(tokens[-1], match[1]))):
                match = shorter[match[1]]
            if match:
                tokens.append(match[1])
                starts.append(at)
                at += match[0]
                match = longest[at]
            elif tokens:
                dead[at] = 1
                at, match = starts.pop(), shorter[tokens.pop()]
            else:
                raise ValueError(f"the vocabulary cannot spell {piece!r}")
        return np.array(tokens, np.int32).tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Token ids of a text without special strings."""
        # One character at a time: a final capital sigma is lower-cased like any other.
        lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = self.find_pieces.findall(lower)
        return b"".join([self.piece_ids(x) if len(x) <= LONG_PIECE else self.encode_piece(x) for x in pieces])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, which may hold special strings."""
        ids, start = [], 0
        for found in self.find_special.finditer(text) if self.find_special else ():
            ids += self.encode_plain(text[start : found.start()]), np.int32(self.special[found[0]]).tobytes()
            start = found.end()
        return np.frombuffer(b"".join([*ids, self.encode_plain(text[start:])]), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of token ids, the tokens joined by spaces."""
        begin = self.token_offset[ids]
        size = self.token_offset[ids + 1] - begin
        shift = begin - (np.cumsum(size) - size)
        return self.token_bytes[np.repeat(shift, size) + np.arange(size.sum())][:-1].tobytes()


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """The codec of a vocabulary file, kept by each worker."""
    return Codec(path)


def encode_texts(texts: pa.Array, codec: Codec) -> pa.ListArray:
    """Token ids of each text; null and empty texts have none."""
    ids = [codec.encode(x.as_py() or "") for x in texts]
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def decode_lists(lists: pa.ListArray, codec: Codec) -> pa.Array:
    """Text of each list of token ids; a null list decodes like an empty one."""
    none = np.zeros(0, np.int32)
    texts = [codec.decode(x.values.to_numpy(zero_copy_only=False) if x.is_valid else none) for x in lists]
    return pa.array(texts, pa.binary()).cast(pa.string())


def encode_and_decode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, its token ``ids``, and the text they ``decoded`` to.

    Null texts count as empty. Repeated rows and ids keep their own rows, an empty table
    gives an empty result, and columns besides ``doc_id`` and ``text`` are not read.
    """

    # One function for both: Spark would encode again to feed a separate decoder.
    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        codec = load_codec(vocabulary_path)
        ids = encode_texts(texts, codec)
        return pa.StructArray.from_arrays([ids, decode_lists(ids, codec)], ["ids", "decoded"])

    return documents.select("doc_id", both("text").alias("both")).select("doc_id", "both.ids", "both.decoded")


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return encode_and_decode(documents, f"{folder}/word_bpe_49k.json").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
