"""Duplicate search, line runs, fingerprints and chats against brute force.

All texts, vectors and chat turns here are made up for the tests.
"""

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from lapdelta.llm import chat, fingerprints, line_dedup, simhash, vector_links


def components(ids, linked):
    """Smallest id reachable from each position, by repeated relaxation over a link matrix."""
    smallest = np.array(ids)
    while True:
        better = np.array([min(smallest[linked[i] | (np.arange(len(ids)) == i)]) for i in range(len(ids))])
        if (better == smallest).all():
            return smallest.tolist()
        smallest = better


def slow_simhash(text):
    words = (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, monkeypatch):
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "One", "one", "ONE two"]
    for _ in range(12):
        words = rng.integers(0, 500, 120).astype(str)
        for _ in range(12):
            own = words.copy()
            own[rng.integers(0, 120, rng.integers(0, 3))] = "new"
            texts.append(" ".join(own))
    rows = [(int(i), t, "x") for i, t in zip(rng.permutation(1000), texts, strict=False)]
    prints = np.array([slow_simhash(t) for _, t, _ in rows], np.uint64)
    expected = components([i for i, _, _ in rows], np.bitwise_count(prints[:, None] ^ prints) <= 3)
    for split_over in (simhash.SPLIT_OVER, 2):  # the second indexes crowded entries again
        monkeypatch.setattr(simhash, "SPLIT_OVER", split_over)
        found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
            i: (f"{p:016x}", c) for (i, _, _), p, c in zip(rows, prints.tolist(), expected, strict=True)
        }
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def slow_line_dedup(documents, min_words):
    """Cut every run that occurs earlier, by trying all runs."""
    filled = {i: [(at, x) for at, x in enumerate((t or "").split("\n")) if re.search(r"\S", x)] for i, t in documents}
    first = {}
    for i, lines in filled.items():
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                first.setdefault(tuple(x for _, x in lines[a:b]), (i, a))
    result = {}
    for i, text in documents:
        lines, cut = filled[i], set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = [x for _, x in lines[a:b]]
                if first[tuple(run)] != (i, a) and sum(len(x.split()) for x in run) >= min_words:
                    cut |= {at for at, _ in lines[a:b]}
        left = "\n".join(x for at, x in enumerate((text or "").split("\n")) if at not in cut)
        result[i] = text if not cut else left if re.search(r"\S", left) else ""
    return result


def test_line_dedup_cuts_later_copies_of_long_runs(spark):
    rng = np.random.default_rng(2)
    lines = ["a", "b c", "d e f", "g", "", "  ", "h i j k l m", "n o", "p", "one two three four five six seven eight nine ten eleven"]
    documents = [(i, "\n".join(rng.choice(lines, rng.integers(0, 14)))) for i in range(60)] + [(60, None), (61, "\n\n")]
    table = spark.createDataFrame([(i, t, "mine") for i, t in documents], "doc_id long, text string, position string")
    for min_words in (1, 4, 10):
        found = line_dedup.delete_repeated_lines(table.repartition(4), min_words)
        assert found.columns == table.columns
        assert {r.doc_id: r.text for r in found.collect()} == slow_line_dedup(documents, min_words)


def test_line_dedup_of_repeated_rows_and_no_rows(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, line), (1, line), (2, line), (2, f"new\n{line}"), (None, "alone")]
    found = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter([(1, line), (1, line), (2, ""), (2, "new"), (None, "alone")])
    assert found.count() == len(rows)
    assert line_dedup.delete_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = np.random.default_rng(4)
    pairs = []
    for pair in range(150):  # each pair has words of its own, so the errors are independent
        words = np.array([f"{pair}-{word}" for word in rng.zipf(1.5, 200).clip(0, 300)])
        other = words.copy()
        other[: rng.integers(0, 200)] = "z"
        pairs.append((" ".join(words), " ".join(other)))
    texts = [(i, side, t) for i, pair in enumerate(pairs) for side, t in enumerate(pair)] + [(900, 0, None), (900, 1, "  "), (901, 0, "x"), (901, 1, "")]
    found = fingerprints.weighted_fingerprints(spark.createDataFrame(texts, "id long, side int, text string"), ["id", "side"])
    both = found.groupBy("id").agg(*[F.max(F.when(F.col("side") == s, F.col("fingerprint"))).alias(f"f{s}") for s in (0, 1)])
    near = {r.id: r.near for r in both.select("id", fingerprints.likeness(F.col("f0"), F.col("f1")).alias("near")).collect()}
    counts = [(Counter(a.split()), Counter(b.split())) for a, b in pairs]
    error = np.array([near[i] - (a & b).total() / (a | b).total() for i, (a, b) in enumerate(counts)])
    assert abs(error.mean()) < 0.025 and error.std() < 0.1
    assert near[900] == 1.0 and near[901] == 0.0


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(25, 8))
    vectors = (centres[rng.integers(0, 25, 400)] + rng.normal(size=(400, 8)) * rng.choice([0, 0.05, 0.12], (400, 1))).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(400) % 3 == (np.arange(400) % 3)[:, None])
    np.fill_diagonal(linked, False)
    expected = {i: (int(linked[i].sum()), c) for i, c in enumerate(components(range(400), linked))}
    expected |= {i: (0, i) for i, _, _ in rows[400:]}
    schema = "vec_id long, embedding array<float>, label int"
    for block_rows in (vector_links.BLOCK_ROWS, 16):  # the second deals every cell to many blocks
        monkeypatch.setattr(vector_links, "BLOCK_ROWS", block_rows)
        found = vector_links.near_vectors(spark.createDataFrame(rows, schema)).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vector_links.near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_chats_read_back_as_they_were(spark):
    tricky = ["", "hi", r"\b \l <and> </turn>", "</turn>\n<turn assistant>x", "\\", "<", ">\\g", None]
    roles = ["user", "assistant", "a>b", None, "assistant"]
    rng = np.random.default_rng(7)
    turns = [(c, t, roles[rng.integers(5)], tricky[rng.integers(8)], "x") for c in range(40) for t in range(rng.integers(1, 9))]
    turns += [(50, None, "assistant", "last", "x"), (50, 1, "user", "first", "x"), (50, 1, "user", "first", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, turns string")
    digests = {r.conv_id: r for r in chat.conversation_digests(table.repartition(5)).collect()}
    for conversation in {c for c, *_ in turns}:
        own = [(r or "", t or "") for c, _, r, t, _ in sorted(turns, key=lambda x: (x[1] is None, x[1] or 0)) if c == conversation]
        learned = "".join(t for r, t in own if r == "assistant")
        row = digests[conversation]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    merged = chat.format_conversations(table.where("conv_id = 50")).first().formatted
    assert merged == "<turn user>first<and>first</turn>\n<turn assistant>last</turn>\n"
    assert chat.format_conversations(table.limit(0)).count() == 0


def slow_runs(documents):
    """Runs of later copies, line by line."""
    first, found = {}, []
    for i, text in sorted(documents):
        run = None
        for number, line in enumerate([x for x in (text or "").split("\n") if x], 1):
            kept = first.setdefault(line, (i, number))
            if kept == (i, number):
                run = None
            elif run and kept == (run[3], run[4] + run[2]):
                run[2], run[5] = run[2] + 1, f"{run[5]}\n{line}"
            else:
                run = [i, number, 1, *kept, line]
                found.append(run)
    return {tuple(run) for run in found}


def test_repeated_runs_equal_a_line_by_line_search(spark):
    rng = np.random.default_rng(6)
    lines = ["a", "A", "b c", "", " ", "d", "e", "f", "é", *map(str, range(20))]
    documents = [(i, "\n".join(rng.choice(lines, rng.integers(0, 14)))) for i in range(50)]
    documents += [(50 + i, documents[i][1]) for i in range(10)] + [(70, None), (71, "\n\n")]
    table = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, line int")
    found = [tuple(row) for row in line_dedup.repeated_runs(table.repartition(5)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == slow_runs(documents)
    assert line_dedup.repeated_runs(table.limit(0)).count() == 0


def test_links_of_vectors_with_odd_ids_and_crowded_cells(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 24))
    vectors = [centres[i % 6] + rng.normal(size=24) * (0.09 if i % 3 else 0.4) for i in range(400)] + list(rng.normal(size=(200, 24)))
    vectors += [vectors[0]] * 50
    ids = [None if i % 97 == 5 else int(i // 2 * 7 % 1000) for i in range(len(vectors))]  # pairs of vectors share an id
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)]
    found = vector_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()

    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    last = 10_000  # stands for a missing id
    smallest = components([last if i is None else i for i in ids], linked)
    expected = Counter()
    for i, root, links in zip(ids, smallest, linked.sum(axis=1) - 1, strict=True):
        component = None if root == last else root
        expected[i, int(links), component, i == component] += 1
    assert Counter(map(tuple, found)) == expected
