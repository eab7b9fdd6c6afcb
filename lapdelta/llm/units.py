"""Text units that a tokenizer encodes on their own, and a per-worker memo over them.

A unit is a word with the white space before it. The supported tokenizers split text
into pieces before merging anything, and no piece starts in one word and ends in the
white space or word after it. So the position where a word ends and white space starts
is always a piece boundary, whatever surrounds it, and the tokens of a text are the
tokens of its units in order. Words repeat a lot, so each worker asks the tokenizer once
for a unit and remembers the answer. It asks for many units in one text, which costs a fraction
of as many calls, and tells their tokens apart by their offsets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, islice

import numpy as np
from tokenizers import Tokenizer

#: White space as the tokenizers' patterns see it (the Unicode property White_Space).
SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
#: Letters that stay single letters in lower case, and punctuation that no special string ends with.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = "!#$%&*,.:;?"
UNIT = re.compile(
    f"[{SPACE}]*[{LETTERS}]++(?=[{MARKS}]*+(?:[{SPACE}]|\\Z))|[{MARKS}]++(?=[{SPACE}]|\\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
)
#: A space and a word of letters: one piece for every supported tokenizer.
PLAIN = re.compile(f" [{LETTERS}]+").fullmatch
WORD_END = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

#: Units remembered per worker, and the longest one worth remembering.
MEMO_UNITS = 1 << 20
MEMO_CHARS = 64
#: Texts cut into units at a time, and units encoded at a time.
TEXTS_AT_ONCE = 256
UNITS_AT_ONCE = 4096

# Spark runs a worker per core already.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a ``.json`` file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class UnitMemo:
    """The token ids of units, remembered for units met before.

    Ids are kept as the bytes of 32-bit integers. They are quick to join, and Python's garbage
    collector does not have to visit them.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.known: dict[str, bytes] = {}
        # Vocabularies mark either the last token of a word or the space before its first one.
        self.word_end = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.marked[number] = token.endswith(self.word_end) if self.word_end else token.startswith("Ġ")

    def learn(self, units: Iterable[str]) -> None:
        """Remember ``units`` that are a space and a word of letters each."""
        for some in batched(units, UNITS_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, np.int32)
            marks = np.flatnonzero(self.marked[ids])
            cuts = (4 * (np.append(0, marks + 1) if self.word_end else np.append(marks, len(ids)))).tolist()
            stored = ids.tobytes()
            for unit, a, b in zip(some, cuts[:-1], cuts[1:], strict=True):
                self.known[unit] = stored[a:b]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for some in batched(texts, TEXTS_AT_ONCE):
            units = [UNIT.findall(text) for text in some]
            new = set().union(*units).difference(self.known)
            alone = {unit for unit in new if len(unit) > MEMO_CHARS or not PLAIN(unit)}
            self.learn(new - alone)
            for unit in alone:
                ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
                self.known[unit] = np.array(ids, np.int32).tobytes()
            for own in units:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32)
            for unit in alone:  # long units would fill the memory
                if len(unit) > MEMO_CHARS:
                    del self.known[unit]
            if len(self.known) > MEMO_UNITS:  # the oldest half goes; frequent units soon return
                for unit in list(islice(self.known, MEMO_UNITS // 2)):
                    del self.known[unit]


@lru_cache(maxsize=4)
def unit_memo(path: str) -> UnitMemo:
    """The memo of a tokenizer file, kept by each worker."""
    return UnitMemo(path)
