"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with follow-the-regularised-leader updates and scores a text by
one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestlake.llm.sampling import bounded_sample, key_remainder
from nestlake.llm.textarrays import SpanHashes, add_text_columns, find_words, mix, ngram_hashes, slices, text_bytes
from nestlake.session import ship_with_tasks
from nestlake.sources.tables import read_table

BITS = 20
#: Labelled texts that a model is fitted on at most.
SAMPLE_ROWS = 8_000
#: A text is taken for good from this score on.
THRESHOLD = 0.3

#: What a byte looks like: letters, capitals, digits, and anything else as itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")


def text_features(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature numbers of every word position, and the number of each text's first word.

    A position has the hashed word, the pair with the word before, the same two
    for the words' shapes (runs of small letters, capitals, digits and signs),
    and whether its run of three words has occurred in the text before.
    """
    data, bounds = text_bytes(column)
    starts, stops, first = find_words(data, bounds)
    words = SpanHashes(data).of(starts, stops)

    looks = _SHAPE[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = looks[1:] != looks[:-1]
    new[starts] = True
    at = np.concatenate([[0], np.cumsum(new[:-1])])
    shapes = SpanHashes(looks[new[:-1]], 1).of(at[starts], at[stops])

    def paired(x: np.ndarray, salt: int) -> np.ndarray:
        before = np.concatenate([x[:0], [np.uint64(0)], x[:-1]])[: len(x)]
        before[first[:-1][first[:-1] < len(x)]] = 0
        return mix(before * np.uint64(0x9E3779B97F4A7C15) + x + np.uint64(salt))

    triples, begin = ngram_hashes(words, first, 3)
    text = np.repeat(np.arange(len(first) - 1), np.diff(begin))
    keys = triples + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(words), np.uint64)
    repeated[np.arange(len(keys)) + (first[:-1] - begin[:-1])[text] + 2] = again
    hashed = [words, paired(words, 1), mix(shapes + np.uint64(2)), paired(shapes, 3), mix(repeated + np.uint64(4))]
    return [(h >> np.uint64(64 - BITS)).astype(np.int32) for h in hashed], first


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature number, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        features, first = text_features(column)
        each = np.zeros(len(features[0]))
        for f in features:
            each += self.weights[f]
        sums = np.concatenate([[0.0], np.cumsum(each)])
        dot = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(dot + self.bias, -500, 500)))


def ftrl(
    rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 5, alpha: float = 2.0, beta: float = 1.0,
    l1: float = 1e-3, l2: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights and bias after follow-the-regularised-leader updates on ``(label, features, values)`` in order.

    The bias is the last weight; its value is 1 in every row.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for label, i, x in rows:
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -500, 500))) - label) * x
            square = n[i] + g * g
            z[i] += g - (np.sqrt(square) - np.sqrt(n[i])) / alpha * w
            n[i] = square
    out = weights(slice(None))
    return out[:-1].astype(np.float32), float(out[-1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """A model fitted on about ``sample_rows`` of the labelled documents (all if there are fewer).

    Rows with a null label are left out.  Without labelled rows every score is 0.5.
    The sample is featurised where it lies; one task takes the updates, as each
    builds on the one before, and its input is bounded by the sample.
    """
    chosen = bounded_sample(labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("_label")), key, sample_rows)
    known = docs.select(key, text).join(F.broadcast(chosen), key)  # bounded by sample_rows

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            features, first = text_features(part.column(text))
            ids, values = [], []
            for a, b in zip(first[:-1], first[1:], strict=True):
                i, n = np.unique(np.concatenate([f[a:b] for f in features]), return_counts=True)
                ids.append(i)
                values.append((n / max(b - a, 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [part.column(key), part.column("_label").cast(pa.int32()),
                 pa.array(ids, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                names=["k", "y", "i", "x"],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for y, i, x in zip(*(batch.column(c) for c in ("y", "i", "x")), strict=True):
                ids = np.append(i.values.to_numpy(), 1 << BITS)
                rows.append((y.as_py(), ids, np.append(x.values.to_numpy(), np.float32(1))))
        if rows:
            weights, bias = ftrl(rows)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([bias])], names=["w", "b"])

    kind = docs.schema[key].dataType.simpleString()
    features = known.mapInArrow(featurise, f"k {kind}, y int, i array<int>, x array<float>")
    ordered = features.repartition(1).sortWithinPartitions(F.xxhash64("k"), "k", "y")
    model = ordered.mapInArrow(train, "w binary, b double").first()
    if model is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(model.w, np.float32), model.b)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with each text's score from 0 to 1; null and empty texts get the bias alone."""
    return add_text_columns(docs, text, [T.StructField(score, T.DoubleType())], lambda column, _: [model.score(column)])


def training_labels(spark, root: str) -> DataFrame:
    """The labels to learn from; every fifth part of the documents is held out."""
    return read_table(spark, root, "labels").where(key_remainder("doc_id", 5) != 0)


def document_scores(spark, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, root)))
    return scored.select(
        "doc_id",
        (key_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


ship_with_tasks(__name__)
