"""Toxicity scores: a linear classifier of character n-grams scaled by log-count ratios.

A document is the set of its n-grams, each worth the naive Bayes log ratio of
how often it occurs in toxic and in other documents.  A logistic regression on these
values gives the score.  Every n-gram of the training texts takes part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiq.llm.chars import char_chunks
from topiq.llm.sampling import sample_ids

SIZES = (3, 4, 5)  # characters in an n-gram
BUCKET_BITS = 20  # n-grams are hashed into 2 ** 20 features
TRAINING_ROWS = 5_000  # most labelled texts of each class that are learnt from
TRAINING_CHARS = 1 << 24  # and most characters of them all
PENALTY = 1e-5  # of squared weights
PASSES = 10  # over the training texts
PARTS = 4  # that the training texts are dealt into to find where to cut the scores


class DocumentFeatures:
    """The distinct n-grams of texts, as feature numbers."""

    def __init__(self):
        self._last = np.zeros(1 << BUCKET_BITS, np.int32)

    def of(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for _, codes, starts in char_chunks([text and text.lower() for text in texts]):
            value, hashed = np.zeros(len(codes), np.uint32), []
            for size in range(1, max(SIZES) + 1):
                value = (value[:len(codes) - size + 1] * np.uint32(0x01000193)) ^ codes[size - 1:]
                if size in SIZES:
                    hashed.append((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
            for start, end in zip(starts.tolist(), starts[1:].tolist()):
                found = np.concatenate([features[start:max(start, end - size + 1)]
                                        for size, features in zip(SIZES, hashed)])
                # Each feature remembers its last place, which alone is kept.
                places = np.arange(len(found), dtype=np.int32)
                self._last[found] = places
                yield found[self._last[found] == places]


@dataclass
class Model:
    """The ``weights`` of all features, their ratios included, and the ``bias`` of empty texts."""

    weights: np.ndarray
    bias: float

    def value(self, features: np.ndarray) -> float:
        return self.weights[features].sum() + self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.value(features), -500, 500))))


def _fit(documents: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Logistic regression by dual coordinate ascent, which needs no step size."""
    totals, counts = np.array([(~toxic).sum(), toxic.sum()]), np.ones((2, 1 << BUCKET_BITS))
    for features, label in zip(documents, toxic):
        counts[int(label), features] += 1
    ratios = np.log(counts[1] / (totals[1] + 2)) - np.log(counts[0] / (totals[0] + 2))
    ratios[(counts == 1).all(0)] = 0.0  # in no training text
    squares = np.array([ratios[features] @ ratios[features] for features in documents])
    ratios /= np.sqrt(np.median(squares)) or 1.0
    weights, bias, dual = np.zeros(1 << BUCKET_BITS), 0.0, np.zeros(len(documents))
    signs, scale = np.where(toxic, 1.0, -1.0), 1 / (PENALTY * len(documents))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(documents)).tolist():
            features = documents[i]
            values = ratios[features]
            margin = signs[i] * (values @ weights[features] + bias)
            step = (1 / (1 + np.exp(np.clip(margin, -500, 500))) - dual[i]) / (
                0.25 + scale * (values @ values + 1))
            dual[i] += step
            weights[features] += step * signs[i] * scale * values
            bias += step * signs[i] * scale
    return Model(weights * ratios, bias)


def _best_cut(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value above which texts are best called toxic, by precision and recall together."""
    order = np.argsort(-values)
    values, hits = values[order], np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.arange(len(hits)) + 1 + hits[-1])))
    return float(values[best:best + 2].mean())


def fit(texts: list[str | None], labels: list[int]) -> Model:
    """A model of labelled texts (1: toxic).

    A score of 0.5 is put where texts are told apart best by models that have not seen
    them.  Without texts of both labels all weights are 0 and the bias names the one.
    """
    toxic = np.array(labels, np.int64) == 1
    if toxic.all() or not toxic.any():
        return Model(np.zeros(1 << BUCKET_BITS), 5.0 if toxic.any() else -5.0)
    documents = [features.astype(np.int32) for features in DocumentFeatures().of(texts)]
    # Each label is dealt evenly over the parts.
    part = np.empty(len(toxic), np.int64)
    for label in (False, True):
        part[toxic == label] = np.arange((toxic == label).sum()) % PARTS
    values = np.zeros(len(toxic))
    for i in range(PARTS):
        rest = np.flatnonzero(part != i)
        if toxic[rest].any() and not toxic[rest].all():
            model = _fit([documents[j] for j in rest], toxic[rest])
            for j in np.flatnonzero(part == i):
                values[j] = model.value(documents[j])
    model = _fit(documents, toxic)
    return Model(model.weights, model.bias - _best_cut(values, toxic))


def train(labelled: DataFrame) -> Model:
    """A model from rows of text and label (1: toxic), a sample of bounded size."""
    sample = labelled.select("text", "label").toArrow()
    return fit(sample.column("text").to_pylist(), sample.column("label").to_pylist())


def score(docs: DataFrame, model: Model, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row of ``docs``.

    Whole texts are read.  Null and empty texts get the score of a text without
    any known n-gram.  Repeated rows are kept; other columns are left out.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = DocumentFeatures()
        for batch in batches:
            scores = [model.score(found) for found in features.of(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
                           scored, "doc_id long, score double")


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of the rows to learn from: ``labels`` holds doc_id and toxic (0 or 1).

    At most ``TRAINING_ROWS`` of each class, and of these as many as ``TRAINING_CHARS`` allow.
    """
    ids = sample_ids(labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")), TRAINING_ROWS, "toxic")
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(ids), "doc_id").select("text", F.col("toxic").alias("label"), "doc_id")
    # The sample is bounded, so one task may rank its lengths.
    before = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "label", "text")
    chars = F.sum(F.coalesce(F.char_length("text"), F.lit(0))).over(before)
    sizes = chosen.withColumn("chars", chars).filter(F.col("chars") <= TRAINING_CHARS)
    return sizes.select("text", "label")


def fold(id_column: Column, folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``folder``, learnt from the labels outside fold 0 of 5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(fold(F.col("doc_id"), 5) != 0)
    model = train(training_sample(docs, labels))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
