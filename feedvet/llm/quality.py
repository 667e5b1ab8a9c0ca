"""A quality score for texts: logistic regression over hashed words and word pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvet.llm.words import WORDS_AND_SIGNS, Words, per_piece, runs

BITS = 18  # features are hashed to 2**BITS weights
SAMPLE = 8000  # labelled documents that the classifier learns from, at most
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.05  # of the follow-the-regularised-leader updates

_FEATURES = pa.struct([("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))])


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the weights it touches and how strongly; the squares of the strengths add up to 1.

    Words, runs of punctuation and pairs of them count, in the letter case that they have.
    """
    words = Words(column, WORDS_AND_SIGNS, fold_case=False)
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        own = words.hashes[low:high]
        tokens = np.concatenate([own, runs(own, 2)]) if len(own) > 1 else own
        at, counts = np.unique((tokens >> np.uint64(64 - BITS)).astype(np.int32), return_counts=True)
        value = np.sqrt(counts)
        yield at, (value / max(1e-9, np.linalg.norm(value))).astype(np.float32)


def _feature_rows(texts: pa.Array) -> pa.Array:
    return per_piece(lambda piece: pa.array(({"at": a, "value": v} for a, v in _features(piece)), _FEATURES), texts, _FEATURES)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass after another of per-coordinate FTRL updates; returns the weights, the last one for all texts."""
    size = (1 << BITS) + 1
    slopes, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = slopes[at]
        w = -(z - np.sign(z) * L1) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)
        return np.where(np.abs(z) <= L1, 0.0, w)

    rows = [
        (np.append(np.asarray(r["at"], np.int32), size - 1), np.append(np.asarray(r["value"], np.float32), 1.0), label)
        for batch in batches
        for r, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
    ]
    for _ in range(PASSES):
        for at, value, label in rows:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            grown = squares[at] + slope**2
            slopes[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * w
            squares[at] = grown
    yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype(np.float32).tobytes()], pa.binary())], names=["weights"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Learn weights from labelled texts; ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad.

    Of more than ``sample`` labels, a fixed pseudo-random choice is taken, so one task can learn from
    their hashed features in order.  Labels other than 0 and 1 and labels without document are left out.
    """
    chosen = (
        labels.where("label IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        .select(F.col("doc_id").alias("labelled"), "label")
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    text_features = F.arrow_udf(_feature_rows, "struct<at: array<int>, value: array<float>>")
    features = rows.select(text_features(F.coalesce("text", F.lit(""))).alias("features"), "label", F.xxhash64("doc_id").alias("order"))
    ordered = features.repartition(1).sortWithinPartitions("order", "label").select("features", "label")
    learned = ordered.mapInArrow(_learn, "weights binary").first()
    return np.frombuffer(learned["weights"], np.float32) if learned else np.zeros((1 << BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good; null and empty texts get the base rate."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        def scores(piece: pa.Array) -> pa.Array:
            margins = np.array([weights[at] @ value for at, value in _features(piece)], float) + weights[-1]
            return pa.array(1 / (1 + np.exp(-margins)))

        return per_piece(scores, texts, pa.float64())

    return docs.select("doc_id", probability(F.coalesce("text", F.lit(""))).alias("score"))
