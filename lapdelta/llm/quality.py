"""Score document quality with random-indexing word vectors and a small neural network.

Every word has a sparse random index vector that follows from its hash. Its word vector adds
the index vectors of the words around it in the training texts, so words used alike get
vectors alike. A document is the mean of its words' vectors, with that mean's length and the number of
words: few different words make a long mean. A network with one hidden layer turns this into a probability, and a temperature
fitted on held-back training rows calibrates it.

The model is fitted on at most ``TRAIN_ROWS`` labelled documents, chosen by a hash of their id, so
its size and the driver's work do not grow with the corpus. Scoring reads every whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapdelta.sources.workspace import stash

TRAIN_ROWS = 12_000
THRESHOLD = 0.3
#: Labelled rows whose hashed id has the remainder HELD_OUT are never learned from.
FOLDS, HELD_OUT, CALIBRATE = 5, 0, 1

WORD = re.compile(r"\w+|[^\w\s]+")
#: Words share this many vectors by hash, which bounds the model.
BUCKETS = 1 << 15
WIDTH = 48
INPUTS = WIDTH + 2
NON_ZERO = 6
WINDOW = 2
HIDDEN = 32
EPOCHS = 60
SEED = 11


@lru_cache(maxsize=1 << 18)
def bucket(word: str) -> int:
    """The vector that a word uses."""
    return zlib.crc32(word.encode()) % BUCKETS


def buckets(text: str | None) -> np.ndarray:
    """The vectors that a text's words use, in order."""
    return np.fromiter(map(bucket, WORD.findall(text or "")), np.int64)


@lru_cache(maxsize=1)
def index_vectors() -> np.ndarray:
    """Sparse random vectors with entries of one and minus one."""
    rng = np.random.default_rng(SEED)
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    places = rng.random((BUCKETS, WIDTH)).argpartition(NON_ZERO, axis=1)[:, :NON_ZERO]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), places.shape), axis=1)
    return vectors / np.float32(np.sqrt(NON_ZERO))


def context_sums(texts: Iterable[str | None]) -> np.ndarray:
    """For each word, the sum of the index vectors of the words within ``WINDOW`` of it."""
    index, total = index_vectors(), np.zeros((BUCKETS, WIDTH))
    for text in texts:
        words = buckets(text)
        around = np.zeros((len(words), WIDTH), np.float32)
        for step in range(1, min(WINDOW, len(words) - 1) + 1):
            around[step:] += index[words[:-step]]
            around[:-step] += index[words[step:]]
        np.add.at(total, words, around)
    return total


def word_vectors_from(context: np.ndarray) -> np.ndarray:
    """Unit word vectors from the words' own index vectors and their contexts, around the mean of all contexts."""
    size = np.linalg.norm(context, axis=1, keepdims=True)
    common = context.sum(axis=0) / max(float(np.linalg.norm(context.sum(axis=0))), 1e-6)
    context = context / np.maximum(size, 1e-6)
    vectors = index_vectors() + context - (context @ common)[:, None] * common
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def pooled(word_vectors: np.ndarray, text: str | None) -> np.ndarray:
    """A document's input to the network: the mean of its word vectors, the mean's length, and the number of words."""
    words = buckets(text)
    out = np.zeros(INPUTS, np.float32)
    if len(words):
        for at in range(0, len(words), 1 << 16):
            out[:WIDTH] += word_vectors[words[at : at + (1 << 16)]].sum(axis=0)
        out[:WIDTH] /= len(words)
        out[WIDTH:] = np.linalg.norm(out[:WIDTH]), np.log1p(len(words))
    return out


@dataclass
class Network:
    """A two-layer network over standardised inputs, with a temperature for its logits."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -40, 40)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, calibrate: np.ndarray) -> Network:
    """Fit the network on the rows outside ``calibrate`` and its temperature on the rows inside.

    With labels of one kind or none, every score is the smoothed share of ones.
    """
    rng = np.random.default_rng(SEED)
    x, y = inputs[~calibrate].astype(np.float64), labels[~calibrate].astype(np.float64)
    n_inputs = inputs.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights = [
        rng.normal(0, n_inputs**-0.5, (n_inputs, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])
    ]
    if len(set(y.tolist())) < 2:
        return Network(np.zeros(n_inputs), np.ones(n_inputs), weights)
    network = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, weights)
    x = (x - network.mean) / network.scale
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            step += 1
            rows = order[at : at + 128]
            hidden = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3][0], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            for weight, slope, (first, second) in zip(weights, slopes, moments, strict=True):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                weight -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if calibrate.any():
        logits, truth = network.logits(inputs[calibrate]), labels[calibrate]
        tried = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in tried]
        network.temperature = float(tried[int(np.argmin(loss))])
    return network


def fold(doc_id: Column) -> Column:
    """A number from 0 to ``FOLDS - 1`` that depends on the id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def fit_quality(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Callable[[Column], Column]:
    """Learn ``labels(doc_id, quality)`` and return a function from a text column to its score.

    Rows with a null label or id are not learned from.
    """
    spark = documents.sparkSession
    usable = labels.where(F.col("quality").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(train_rows)
    # The chosen rows are few by their limit, so every task can hold them.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stash(sample.select("text", "quality", (fold(F.col("doc_id")) == CALIBRATE).alias("calibrate")), "quality-sample")

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = context_sums(text.as_py() for batch in batches for text in batch["text"])
        yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["sums"])

    # A fixed number of parts, each as large as the word vectors.
    parts = sample.select("text").repartition(8).mapInArrow(partial_sums, "sums binary").toLocalIterator()
    context = np.zeros((BUCKETS, WIDTH), np.float32)
    for part in parts:
        context += np.frombuffer(part["sums"], np.float32).reshape(BUCKETS, WIDTH)
    word_vectors = spark.sparkContext.broadcast(word_vectors_from(context))

    @F.arrow_udf("array<float>")
    def inputs(texts: pa.Array) -> pa.Array:
        return pa.array([pooled(word_vectors.value, x.as_py()) for x in texts], pa.list_(pa.float32()))

    rows = sample.select(inputs("text").alias("inputs"), "quality", "calibrate").toArrow()
    features = np.array(rows["inputs"].to_pylist(), np.float32).reshape(-1, INPUTS)
    network = fit_network(features, rows["quality"].to_numpy().astype(np.int64), rows["calibrate"].to_numpy().astype(bool))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([pooled(word_vectors.value, x.as_py()) for x in texts], np.float32).reshape(-1, INPUTS)
        return pa.array(network.probability(features), pa.float64())

    return score


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Null texts are scored like empty ones. Repeated rows and ids keep their own rows. Only
    ``doc_id`` and ``text`` are read, and of these only the text enters the score.
    """
    score = fit_quality(documents, labels)
    scored = documents.select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(False)).alias("held_out"), score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score at least ``threshold``, with all their columns."""
    score = fit_quality(documents, labels)
    return documents.where(score(F.col("text")) >= threshold)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
