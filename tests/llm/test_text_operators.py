"""Token, byte-pair, block, packing and quality operators against the libraries or direct computation.

All texts here are made up for the tests.
"""

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapdelta.llm import bpe, packing, quality, token_blocks, token_counts
from lapdelta.llm.units import load_tokenizer, unit_memo

PIECES = ["abc", "The", "rrrr", " ", "  ", "\n", "\t", "é", "É", "<|endoftext|>", "<|", "'s", "12", "!", "\x1c", "ß", "Σ", "x" * 70]
PIECES += [chr(0x3000), chr(0x301), chr(0x65E5), chr(0x1F600), ",", "...", "İ", " né", "|>"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)
ODD_ROWS = [
    (1, "The race is on. The race was on!", "a"), (2, None, "b"), (3, "", None), (4, " \n\t ", "c"), (5, "same", "d"), (5, "same", "d"),
    (6, "word " * 9000, "e"), (7, "x" * 40_000, "f"), (8, "<|endoftext|>", "g"), (9, None, None),
]
ODD_SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def word_file():
    return os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"


@pytest.fixture(scope="module")
def byte_file():
    return os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_remembered_units_give_the_librarys_ids(text, word_file, byte_file):
    for path in (word_file, byte_file):
        expected = load_tokenizer(path).encode(text, add_special_tokens=False).ids
        assert next(unit_memo(path).encode([text])).tolist() == expected


@settings(max_examples=300, deadline=None)
@given(text=TEXTS, chunk=st.integers(4, 30), overlap=st.integers(1, 9))
def test_spliced_chunks_count_like_the_whole_text(text, chunk, overlap, byte_file):
    tokenizer = load_tokenizer(byte_file)

    def starts(part):
        return [at for at, _ in tokenizer.encode(part, add_special_tokens=False).offsets]

    assert token_counts.count_in_chunks(starts, text, chunk, overlap) == len(starts(text))


@settings(max_examples=300, deadline=None)
@given(text=TEXTS)
def test_byte_pairs_encode_and_decode_like_the_library(text, word_file):
    tokenizer, codec = load_tokenizer(word_file), bpe.load_codec(word_file)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert codec.encode(text).tolist() == expected
    assert codec.decode(codec.encode(text)).decode() == tokenizer.decode(expected, skip_special_tokens=False)


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**31 - 1)), min_size=1, max_size=700))
def test_blocks_give_back_their_ids(ids):
    ids = np.array(ids, np.int32)
    assert token_blocks.unpack_ids(token_blocks.pack_ids(ids), len(ids)).tolist() == ids.tolist()


def test_token_counts_of_odd_rows(spark, byte_file):
    rows = token_counts.count_document_tokens(spark.createDataFrame(ODD_ROWS, ODD_SCHEMA), byte_file).collect()
    tokenizer = Tokenizer.from_file(byte_file)
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, _ in ODD_ROWS]
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == sorted(expected)
    assert all(r.over_limit == (r.n_tokens > 512) for r in rows)


def test_byte_pairs_of_odd_rows(spark, word_file):
    rows = bpe.encode_and_decode(spark.createDataFrame(ODD_ROWS, ODD_SCHEMA), word_file).collect()
    tokenizer = Tokenizer.from_file(word_file)
    for row in rows:
        text = next(t for i, t, _ in ODD_ROWS if i == row.doc_id) or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


def test_token_blocks_hold_documents_in_order(spark, word_file, tmp_path):
    token_blocks.write_token_blocks(spark.createDataFrame(ODD_ROWS, ODD_SCHEMA).repartition(3), word_file, f"{tmp_path}/blocks")
    rows = token_blocks.read_token_blocks(spark, f"{tmp_path}/blocks").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(word_file)
    start = 0
    for row, (doc_id, text, _) in zip(rows, ODD_ROWS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_bucket_ends_have_the_least_padding():
    rng = np.random.default_rng(3)
    for _ in range(20):
        lengths = np.sort(rng.choice(60, 8, replace=False)) + 1
        counts = rng.integers(1, 30, 8)

        def padding(ends):
            return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts, strict=True))

        found = packing.bucket_ends(lengths, counts, 3)
        others = ([*some, lengths[-1]] for size in range(3) for some in combinations(lengths[:-1], size))
        assert len(found) <= 3 and padding(found) == min(map(padding, others))


def test_packing_places_every_row_once(spark):
    rows = [(i % 900, "w " * (i % 37 if i % 50 else 5000)) for i in range(1000)] + [(1000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    length = F.coalesce(F.regexp_count("text", F.lit("w")), F.lit(0)).cast("long")
    packed = packing.pack(documents, length, buckets=4, batch_tokens=200).toPandas()
    assert len(packed) == len(rows) and (packed.n_tokens <= packed.padded_tokens).all()
    batches = packed.groupby(["bucket", "batch"]).agg(n=("slot", "size"), last=("slot", "max"), padded=("padded_tokens", "max"))
    assert (batches.n == batches["last"] + 1).all()
    assert ((batches.n * batches.padded <= 200) | (batches.n == 1)).all()
    full = batches.groupby("bucket").apply(lambda b: (b.n.iloc[:-1] == max(1, 200 // b.padded.iloc[0])).all())
    assert full.all()


def test_quality_tells_held_out_junk_from_prose(spark):
    rng = np.random.default_rng(5)
    words = ["the", "car", "is", "fast", "on", "a", "long", "straight", "and", "slow", "in", "corners"]
    good = [" ".join(rng.choice(words, 60)) + "." for _ in range(300)]
    junk = [" ".join(f"{w}$$$" for w in rng.choice(words, 60)) for _ in range(300)]
    rows = [(i, text, int(i < 300)) for i, text in enumerate(good + junk)]
    documents = spark.createDataFrame([(i, t, 7.5) for i, t, _ in rows] + [(900, None, None), (901, "", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(902, None)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality.score_documents(documents, labels).collect()}
    assert len(scored) == 602 and scored[900].score == scored[901].score
    held_out = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert [i for i in range(600) if scored[i].held_out] == held_out
    assert all(scored[i].predicted == int(i < 300) for i in held_out)


def test_empty_tables(spark, word_file, byte_file, tmp_path):
    none = spark.createDataFrame([], ODD_SCHEMA)
    assert token_counts.count_document_tokens(none, byte_file).count() == 0
    assert bpe.encode_and_decode(none, word_file).count() == 0
    assert packing.pack(none, F.length("text").cast("long")).count() == 0
    token_blocks.write_token_blocks(none, word_file, f"{tmp_path}/none")
    assert token_blocks.read_token_blocks(spark, f"{tmp_path}/none").count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_documents(none, labels).count() == 0


def test_packed_lengths_are_the_librarys_token_counts(spark, byte_file, tmp_path):
    spark.createDataFrame(ODD_ROWS, ODD_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(byte_file)
    tokenizer.encode_special_tokens = True
    expected = sorted((i, len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for i, text, _ in ODD_ROWS)
    assert sorted((r.doc_id, r.n_tokens) for r in packing.packed_documents(spark, str(tmp_path)).collect()) == expected


def test_word_vectors_equal_a_direct_computation():
    texts = ["the car is fast", "the car , the road", None, "", "one"]
    index, direct = quality.index_vectors(), np.zeros((quality.BUCKETS, quality.WIDTH))
    for text in texts:
        words = (text or "").split()
        for at, word in enumerate(words):
            for other in range(max(0, at - quality.WINDOW), min(len(words), at + quality.WINDOW + 1)):
                if other != at:
                    direct[quality.bucket(word)] += index[quality.bucket(words[other])]
    assert np.allclose(quality.context_sums(texts), direct, atol=1e-5)


def test_network_learns_and_is_calibrated():
    rng = np.random.default_rng(8)
    inputs = rng.normal(size=(3000, 5))
    chance = 1 / (1 + np.exp(-2 * inputs[:, 0]))
    labels = (rng.random(3000) < chance).astype(int)
    found = quality.fit_network(inputs, labels, np.arange(3000) % 4 == 0).probability(inputs)
    assert np.abs(found - chance).mean() < 0.07
