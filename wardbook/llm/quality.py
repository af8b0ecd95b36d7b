"""A quality classifier for whole texts: naive Bayes support vectors on character n-grams.

A text is the set of its byte trigrams, hashed into a fixed number of features,
and of marks for the share of its word pairs that say the same word twice.
Each feature is scaled by the log ratio of its share in the two classes, and a
linear model with hinge loss is fitted to the scaled features by dual coordinate
descent.  Margins of rows left out of partial fits turn margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm.words import slices, utf8, words

FEATURE_BITS = 18
STUTTER_SHARES = np.array([0.01, 0.03, 0.1, 0.3, 0.6])
FEATURES = (1 << FEATURE_BITS) + len(STUTTER_SHARES)
MOST_ROWS = 15_000
SLICE_BYTES = 1 << 20  # a text needs about twenty times its size while its features are found
KEEP_FROM = 0.3


class Model(NamedTuple):
    """Weight of each hashed trigram, and the line from margins to log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the different features it has; a text of under three bytes has none."""
    data, offsets = utf8(texts)
    code = data.astype(np.uint32)
    grams = (code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]) if len(code) > 2 else code[:0]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    hashes, first = words(texts)
    doubled = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])][:len(hashes) + 1]
    pairs = np.maximum(np.diff(first) - 1, 0)
    share = (doubled[first[1:]] - doubled[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(pairs, 1)
    marks = np.searchsorted(STUTTER_SHARES, share, side="right")
    last = np.zeros(1 << FEATURE_BITS, np.int64)
    for a, b, n in zip(offsets[:-1].tolist(), offsets[1:].tolist(), marks.tolist()):
        own = grams[a:max(a, b - 2)]
        places = np.arange(len(own))
        last[own] = places  # of equal features, the last one is taken
        yield np.r_[own[last[own] == places], np.arange(1 << FEATURE_BITS, (1 << FEATURE_BITS) + n, dtype=np.uint32)]


def log_count_ratios(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's share in texts of label 1 to that in the others, with one text added to both."""
    counts = [1 + np.bincount(np.concatenate([np.zeros(0, np.uint32), *(s for s, y in zip(sets, labels) if y == k)]),
                              minlength=FEATURES) for k in (0, 1)]
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def support_vector_weights(sets: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: float = 0.01,
                           passes: int = 12) -> np.ndarray:
    """Weights of the scaled features that minimise hinge loss, by dual coordinate descent."""
    signs = np.where(labels > 0, 1.0, -1.0)
    weights, dual = np.zeros(len(values)), np.zeros(len(sets))
    squares = np.array([(values[s] ** 2).sum() for s in sets]) + 1e-12
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(sets)):
            scaled = values[sets[i]]
            slope = signs[i] * (weights[sets[i]] @ scaled) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost)
            if new != dual[i]:
                weights[sets[i]] += (new - dual[i]) * signs[i] * scaled
                dual[i] = new
    return weights * values


def calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels over the margins, by Newton steps."""
    scale = np.abs(margins).mean() + 1e-12
    x = np.c_[margins / scale, np.ones(len(margins))]
    target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return line[0] / scale, line[1]


def fit(sets: list[np.ndarray], labels: np.ndarray, folds: int = 4) -> Model:
    """Fit a model to labelled feature sets, and calibrate it with margins of sets that their fold's model has not seen."""
    if min(labels.sum(), len(labels) - labels.sum()) < folds:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(FEATURES, np.float32), 1.0, float(np.log(share / (1 - share))))

    def weights(chosen: np.ndarray) -> np.ndarray:
        own = [sets[i] for i in chosen]
        return support_vector_weights(own, log_count_ratios(own, labels[chosen]), labels[chosen])

    fold = np.empty(len(sets), np.int64)
    fold[np.argsort(labels, kind="stable")] = np.arange(len(sets)) % folds
    margins = np.empty(len(sets))
    for k in range(folds):
        partial = weights(np.flatnonzero(fold != k))
        for i in np.flatnonzero(fold == k):
            margins[i] = partial[sets[i]].sum()
    return Model(weights(np.arange(len(sets))).astype(np.float32), *map(float, calibration(margins, labels)))


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Model:
    """Fit a model to batches of ``text`` and ``label``; only the texts' features are kept."""
    sets, labels = [], [np.zeros(0, np.int32)]
    for batch in slices(batches, most_bytes=SLICE_BYTES):
        sets += feature_sets(batch.column(0))
        labels.append(batch.column(1).to_numpy())
    return fit(sets, np.concatenate(labels))


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                most_rows: int = MOST_ROWS) -> Model:
    """Fit the classifier to rows with a label of 0 or 1, in one task.

    Of more than ``most_rows`` labelled rows, about that many are drawn by the
    hash of their text.  Rows without a label are ignored and a null text is
    empty.  With labels of one kind or none, every text gets their smoothed share.
    """
    rows = labelled.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                           F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = most_rows / max(1, rows.count())
    draw = F.pmod(F.xxhash64(F.lit("draw"), "text"), F.lit(1_000_000)) / 1_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_batches(batches)
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.slope]), pa.array([model.shift])],
                              names=["weights", "slope", "shift"])

    row = (rows.where(draw < share).repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
           .mapInArrow(run, "weights binary, slope double, shift double").first())
    if row is None:
        return Model(np.zeros(FEATURES, np.float32), 1.0, 0.0)
    return Model(np.frombuffer(row.weights, np.float32), row.slope, row.shift)


def with_quality(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability, in ``score_col``, that a text's label is 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in slices(batches, text_col, SLICE_BYTES):
            sets = feature_sets(batch.column(batch.schema.get_field_index(text_col)))
            margins = np.array([model.weights[s].sum(dtype=np.float64) for s in sets])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.probability(margins))],
                                             names=[*batch.schema.names, score_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))


def held_out(id_col: str = "doc_id"):
    """Whether a row's label may not be learned from: a fifth of all rows, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_to_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit the classifier to the labelled documents that aren't held out; of differing labels the lower counts."""
    known = labels.groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("_label"))
    learn = docs.where(~held_out(id_col)).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return fit_quality(learn.join(known, "_id"), "_text", "_label")


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``KEEP_FROM`` or more, with the columns they had."""
    score = "_score"
    while score in docs.columns:
        score += "_"
    scored = with_quality(docs, fit_to_labels(docs, labels, id_col, text_col), text_col, score)
    return scored.where(F.col(score) >= KEEP_FROM).drop(score)


def document_quality(spark, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    return with_quality(texts, fit_to_labels(docs, labels)).select(
        "doc_id", "held_out", "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
