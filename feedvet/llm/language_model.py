"""Scoring texts by a language model with hidden states, learned from the corpus.

A text is its words and one end.  Words fall into a fixed number of classes by their ending.  A hidden
Markov model gives the probability of the sequence of classes, and corpus counts give that of each
word within its class, so the classes stay few while the vocabulary grows with the corpus.  The
counts of the most common words go to all tasks; the other words meet their counts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvet.llm.hidden_states import Model, expected_counts, log_likelihoods
from feedvet.llm.words import Words, mix, pieces
from feedvet.workspace import scratch, stored

CLASSES = 1024  # the last is the end's
STATES = 6
COMMON = 1 << 19  # words whose counts go to all tasks
END = np.uint64(0x656E64)
TOGETHER = 1 << 17  # symbols that training handles at once, to bound memory


def _tokens(piece: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of the words and ends of texts, and where each text begins."""
    words = Words(piece)
    last = words.ends - 1
    ending = np.zeros(len(last), np.uint64)
    for back in range(3):
        at = np.maximum(last - back, 0)
        letter = words.data[at] | ((words.data[at] >= 65) & (words.data[at] <= 90)).astype(np.uint8) << 5
        ending = ending << np.uint64(8) | np.where(last - back >= words.starts, letter, 0).astype(np.uint64)
    classes = (mix(ending) % np.uint64(CLASSES - 1)).astype(np.int32)
    ends = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes, ends, END), np.insert(classes, ends, CLASSES - 1), first


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash), its ``class`` and ``n``, how often it occurs in ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0), 8 << 20):
                hashes, classes, _ = _tokens(piece)
                words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(classes[at]), pa.array(n)], names=["word", "class", "n"]
                )

    return texts.select("text").mapInArrow(count, "word bigint, class int, n bigint").groupBy("word").agg(
        F.max("class").alias("class"), F.sum("n").alias("n")
    )


def word_classes(texts: DataFrame) -> DataFrame:
    """``classes`` of the words and the end of each ``text``, in order."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                _, classes, first = _tokens(piece)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(classes.astype(np.int16)))
                yield pa.RecordBatch.from_arrays([lists], names=["classes"])

    return texts.select("text").mapInArrow(classify, "classes array<smallint>")


def _sequences(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a column of sequences into runs of about ``TOGETHER`` symbols: the symbols, and where each sequence begins."""
    symbols, first = column.values.to_numpy(), column.offsets.to_numpy()
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(first, first[at] + TOGETHER, "right")) - 1)
        yield symbols[first[at] : first[to]], first[at : to + 1] - first[at]
        at = to


def learn_states(texts: DataFrame, frequencies: np.ndarray, rounds: int = 7) -> Model:
    """Baum-Welch: each round, tasks add up expected counts over all texts, and their sum makes the next model.

    Words are found once; the rounds read their stored classes.
    """
    sequences = stored(word_classes(texts), "word-classes")

    def next_model(model: Model) -> Model:
        states = len(model.first)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + CLASSES * states)
            for batch in batches:
                for classes, first in _sequences(batch.column(0)):
                    total += np.concatenate([c.ravel() for c in expected_counts(model, classes, first)])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

        sums = sequences.mapInArrow(expect, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(states + states * states + CLASSES * states)
        total[sums["at"].to_numpy()] = sums["n"].to_numpy()
        first, moves, emits = np.split(total, [states, states + states * states])
        first, moves = first + 0.1, moves.reshape(states, states) + 0.1
        emits = emits.reshape(CLASSES, states) + 0.5 * frequencies[:, None] + 1e-6
        return Model(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    model = Model.start(STATES, frequencies)
    for _ in range(rounds):
        model = next_model(model)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` by word counts alone and by the model with states.

    Both learn from ``text`` of ``training``.  Returns per row of ``docs``: ``doc_id``; ``n_tokens``; ``n_known``, tokens
    that training has; ``train_tokens``; ``base_score``, the sum of ``log10((c + 1) / (N + V + 1))``; and ``score``.
    Null and empty texts consist of their end.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = training.select(F.coalesce("text", F.lit("")).alias("text"))
    path = scratch(spark, "word-counts")
    count_words(texts).write.parquet(path)
    counts = spark.read.parquet(path)
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[by_class["class"].to_numpy()] = by_class["n"].to_numpy()
    words[by_class["class"].to_numpy()] = by_class["words"].to_numpy()
    total, vocabulary = int(tokens.sum()), int(words.sum())
    within = np.log10(tokens + words + 1)  # each class keeps room for one unseen word
    model = learn_states(texts, (tokens + 1) / (total + CLASSES))

    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).select("word", "n").toArrow().sort_by("word")
    known, known_n = common["word"].to_numpy(), common["n"].to_numpy()
    shared = spark.sparkContext.broadcast((known, np.log10(known_n + 1.0).astype(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        row = 0
        for batch in batches:
            at = 0
            for piece in pieces(batch.column(1)):
                hashes, classes, first = _tokens(piece)
                hashes = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                starts, n = first[:-1], np.diff(first)
                value = np.where(hit, logs[place], 0.0) if len(known) else np.zeros(len(hashes))
                states = log_likelihoods(model, classes, first) / math.log(10) - np.add.reduceat(within[classes], starts)
                rare = np.concatenate([[0], np.cumsum(~hit)])[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(piece))), batch.column(0).slice(at, len(piece)), pa.array(n),
                     pa.array(np.add.reduceat(hit.astype(np.int64), starts)), pa.array(np.add.reduceat(value, starts)), pa.array(states),
                     pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~hit]))],
                    names=["row", "doc_id", "n_tokens", "n_known", "counted", "states", "rare"],
                )
                row, at = row + len(piece), at + len(piece)

    kind = rows.schema["doc_id"].dataType.simpleString()
    path = scratch(spark, "scores")
    rows.mapInArrow(
        score, f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, counted double, states double, rare array<bigint>"
    ).withColumn("task", F.spark_partition_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    rest = (
        scored.select("task", "row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("task", "row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"))
    )
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.join(rest, ["task", "row"], "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * math.log10(total + vocabulary + 1)).alias("base_score"),
        (counted + F.col("states")).alias("score"),
    )
