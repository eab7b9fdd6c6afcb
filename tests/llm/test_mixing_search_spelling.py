"""Mixing, ranked search and spelling variants against direct computation. All texts are made up for the tests."""

import heapq
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapdelta.llm import mixing, search, spelling

DOCUMENTS = "doc_id bigint, text string, source string, size int, n int, m int, score int"


def documents(spark, rows):
    """Documents from ``(doc_id, text, source)``, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, 2, 3, 4) for row in rows], DOCUMENTS)


# Mixing


def highest_quotients(votes, seats, room):
    won = dict.fromkeys(votes, 0)
    queue = [(-v, -v, party) for party, v in votes.items()]
    heapq.heapify(queue)
    for _ in range(seats):
        _, v, party = heapq.heappop(queue)
        won[party] += 1
        if won[party] < room[party]:
            heapq.heappush(queue, (v / (2 * won[party] + 1), v, party))
    return won


def test_apportionment_gives_each_seat_to_the_highest_quotient(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for group in range(40):
        room = {party: rng.choice([1, 2, 3, 10, 200]) for party in range(rng.randint(1, 8))}
        total = sum(room.values())
        seats = rng.choice([0, total, total - 1, rng.randint(0, total)])
        for party, won in highest_quotients(room, seats, room).items():
            rows.append((group, party, room[party], seats))
            expected[group, party] = won
    parties = spark.createDataFrame(rows, "g int, party int, room bigint, seats bigint")
    quotas = mixing.apportion(parties, ["g"], "party", "room", "seats", "room").collect()
    assert {(x["g"], x["party"]): x["quota"] for x in quotas} == expected


def fair_targets(sizes, share):
    """Hand out by weight, fix full sources, and hand out the rest again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: (3, 1, 2)[at % 3] for at, name in enumerate(names)}
    full = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        weights = sum(weight[name] for name in names if name not in full)
        target = {name: full.get(name, left * weight[name] / weights if weights else 0) for name in names}
        over = [name for name in names if name not in full and target[name] > 2 * sizes[name]]
        if not over:
            return target
        full |= {name: 2 * sizes[name] for name in over}


def test_mix_meets_the_targets_of_its_sources(spark):
    rng = random.Random(1)
    rows = [(at, "w " * rng.randint(0, 90), rng.choice(["a", "b", "Ä", "z", None])) for at in range(900)]
    rows += [(5000 + at, "hot " * 60, "hot") for at in range(600)]
    rows += [(9000, "w " * 5000, "b"), (9001, None, "a"), (9002, None, "empty"), (7, "twice", "a"), (7, "twice", "a"), (None, "no id", "a")]
    given = documents(spark, rows)
    mixed = mixing.mix(given).collect()
    again = mixing.mix(given.repartition(7)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    assert len(mixed) == len(rows)

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    target, taken = fair_targets(sizes, 1.5), Counter()
    for row in mixed:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(target[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[row["source"]] += row["taken"]
    for source, wanted in target.items():
        assert taken[source] == pytest.approx(wanted, abs=mixing.BLOCK_WORDS)


def test_mix_spreads_a_large_source_over_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    rows = [(at, "w " * (at % 50), "large" if at % 3 else f"small {at % 9}") for at in range(3000)]
    mixed = mixing.mix(documents(spark, rows)).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"))
    for row in mixed.collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.01)


def test_mix_of_nothing(spark):
    assert mixing.mix(documents(spark, [])).count() == 0
    blank = mixing.mix(documents(spark, [(1, None, "a"), (2, " ", None)])).collect()
    assert [(x["size"], x["target"], x["taken"]) for x in blank] == [(0, 0.0, 0)] * 2


# Search


def ranked(texts, queries, top):
    """Score every document for every query."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    upper = {at: at + 32 for at in range(65, 91)}
    counts = [(doc, Counter(pattern.findall((text or "").translate(upper)))) for doc, text in texts]
    counts = [(doc, count) for doc, count in counts if count]
    n, length = len(counts), sum(count.total() for _, count in counts)
    df = Counter(term for _, count in counts for term in count)
    expected = set()
    for item, text in queries:
        scores = []
        for doc, count in counts:
            m = 50 + 50 * count.total() * n // length
            hits = {t for t in pattern.findall((text or "").translate(upper)) if t in count}
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in hits}
            score = sum(weights[t] * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in hits)
            if score > 0:
                scores.append((-score, doc is None, doc))
        expected |= {(item, at + 1, doc, -score) for at, (score, _, doc) in enumerate(sorted(scores)[:top])}
    return expected


def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(search, "QUERY_GROUP", 4)
    rng = random.Random(2)
    words = ["The", "the", "été", "ÉTÉ", "x1", "snake_case", "don't", "日本語", "a", *[f"w{k}" for k in range(60)]]
    texts = [(at, " ".join(rng.choices(words, k=rng.choice([1, 5, 5, 5, 40])))) for at in range(300)]
    texts += [(500 + at, "tied words here") for at in range(70)] + [(900, None), (901, " .,_"), (902, "w1 " * 30_000), (None, "w2 w3")]
    queries = [(at, " ".join(rng.choices(words, k=6))) for at in range(12)] + [(50, "tied HERE here"), (51, None), (52, "unheard")]
    index = search.build_index(documents(spark, [(*text, "a") for text in texts]))
    items = spark.createDataFrame([(*query, 1, 2) for query in queries], "item_id int, text string, score int, term int")
    found = [tuple(row) for row in search.search(index, items).collect()]
    assert len(found) == len(set(found))
    assert set(found) == ranked(texts, queries, search.TOP)


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.search(search.build_index(documents(spark, [])), items).count() == 0
    index = search.build_index(documents(spark, [(1, "a b", "s")]))
    assert search.search(index, items.limit(0)).count() == 0


# Spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def test_spelling_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(60)]
    counts = {stem: rng.choice([1, 4, 5, 25, 125, 700]) for stem in stems} | {"short": 50, "aaaaaaa": 30, "aaaaaa": 6, "ñandúes": 5}
    counts |= {"letters": 700, "lettters": 125, "letttters": 25}
    rows = [(word, "x", 1) for word, count in counts.items() for _ in range(count)] + [(None, "x", 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, near string, n int")).collect()

    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {word: min(others, key=lambda x: (-words[x], x), default=None) for word, others in near.items()}
    form = {word: x if x and words[x] >= 5 * words[word] else None for word, x in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(word, form[word], root(word), n, len(near[word]), words.get(form[word])) for word, n in words.items()}
    assert {tuple(row) for row in found} == expected
    assert any(root(word) != (x or word) for word, x in form.items())


def test_spelling_variants_send_no_table_whole_to_the_driver(spark, capsys):
    rows = [("letters",)] * 30 + [("leters",)] * 5
    spelling.spelling_variants(spark.createDataFrame(rows, "word string")).explain()
    spelling.near_words(spark.createDataFrame([("letters", 30), ("leters", 5)], "word string, n long")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_letter_runs_of_odd_texts(spark):
    rows = [(1, "ABC déf9ÉG", "a"), (2, None, "a"), (3, "12 ,", "a")]
    assert [tuple(x) for x in spelling.letter_runs(documents(spark, rows)).collect()] == [(1, "abc"), (1, "déf"), (1, "Ég")]
    assert spelling.spelling_variants(documents(spark, []).select(F.col("text").alias("word"))).count() == 0
