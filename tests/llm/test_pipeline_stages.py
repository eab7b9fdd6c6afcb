"""The corpus pipeline and its stages on small tables. All texts are made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from lapdelta.llm import quality, simhash

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Prose, junk, copies, near copies and odd rows, with labels for the first two."""
    rng = np.random.default_rng(9)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so", "tu") for b in ("der", "fan", "gel", "hum", "jor", "kas")]
    prose = [" ".join(rng.choice(words, 150)) + "." for _ in range(200)]
    junk = [" ".join(f"{w}$$$" for w in rng.choice(words, 60)) for _ in range(200)]
    near = [text[:-1] + " zzz." for text in prose[:20]]
    texts = [*prose, *junk, *prose[:30], *near]
    rows = [(i, text, "en", "made up", len(text)) for i, text in enumerate(texts)]
    rows += [(9000, None, None, None, None), (9001, "", "en", "x", 0), (5, prose[5], "en", "made up", len(prose[5]))]
    return rows, [(i, int(i < 200), 0) for i in range(400)] + [(9000, None, None)]


def test_good_documents_stay_whole(spark, corpus):
    documents, labels = spark.createDataFrame(corpus[0], COLUMNS), spark.createDataFrame(corpus[1], LABELS)
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns
    rows = set(map(tuple, kept.collect()))
    assert rows <= set(corpus[0])
    assert {i for i, *_ in rows if i < 400} == set(range(200))


def test_one_document_of_each_group_stays(spark, corpus):
    documents = spark.createDataFrame(corpus[0], COLUMNS)
    groups = simhash.near_duplicates(documents).collect()
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    ids = [row.doc_id for row in kept.collect()]
    assert set(ids) == {row.component_id for row in groups}
    assert set(range(200)) <= set(ids) and not set(ids) & set(range(400, 430))
    assert ids.count(5) == 2  # a repeated row is the same document


def test_pipeline_takes_all_documents_to_batches(spark, corpus, tmp_path):
    spark.createDataFrame(corpus[0], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(corpus[1], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    ids = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(200)) <= ids
    assert not ids & set(range(200, 400))


def test_every_stage_but_the_last_keeps_the_columns(spark, corpus, tmp_path):
    spark.createDataFrame(corpus[1], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    for rows in (corpus[0], []):
        documents = spark.createDataFrame(rows, COLUMNS)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, documents, str(tmp_path))
            assert found.dtypes == documents.dtypes
            assert found.count() <= len(rows)
