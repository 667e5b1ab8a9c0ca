"""Finding benchmark items in training texts, also where a copy was edited.

Smith-Waterman alignment of the words compares an item with a text, so changed, left out and added
words cost a little and don't hide a copy.  Only places that can reach the wanted similarity are
aligned: a copy keeps most words of the item close together, so it also keeps some of any few words
that are more than a copy may lack.  The item's rarest words are looked up for this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvet.llm.words import Words, pieces

MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0
BLOCK = 200_000  # words of benchmark items that go to all tasks at a time
TOGETHER = 4  # looked-up words that must stand close together, if the item has as many to spare
HITS = 1 << 21  # looked-up words found in texts that are handled at a time, to bound memory
STRETCH = 1 << 16  # words of a text aligned at a time

_SIGNS = bytes(c for c in range(33, 128) if not chr(c).isalnum())


def _plain(column: pa.Array) -> Words:
    """The words of texts without regard to punctuation."""
    kinds = np.ones(256, np.uint8)
    kinds[[*range(33), *_SIGNS]] = 0
    return Words(column, kinds)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two runs of word hashes: its score and where it begins and ends in ``text``.

    Row by row over the item; within a row, gaps are a running maximum, so each row is a few array operations.
    """
    steps = np.arange(len(text) + 1)
    scores, begins = np.zeros(len(text) + 1), steps.copy()
    best = (0.0, 0, 0)
    for word in item:
        diagonal = np.concatenate([[0.0], scores[:-1] + np.where(text == word, MATCH, MISMATCH)])
        upward = scores + GAP
        row = np.maximum(diagonal, upward)
        begin = np.where(diagonal >= upward, np.concatenate([[0], begins[:-1]]), begins)
        begin = np.where(row > 0, begin, steps)
        row = np.maximum(row, 0)
        lifted = row - GAP * steps
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), steps, 0))
        scores, begins = lifted[source] + GAP * steps, begin[source]
        begins = np.where(scores > 0, begins, steps)
        if scores.max() > best[0]:
            end = int(scores.argmax())
            best = (float(scores[end]), int(begins[end]), end)
    return best


class _Items:
    """A block of benchmark items, with what each copy of them must hold to be similar enough.

    An alignment that reaches ``threshold`` matches at least that share of the item's words, and goes over at
    most ``span`` words of the text, as each word between the matches costs something.
    """

    def __init__(self, table: pa.Table, threshold: float):
        words = _plain(table["text"].combine_chunks())
        filled = np.flatnonzero(np.diff(words.first))
        self.ids = [table["item_id"][int(i)].as_py() for i in filled]
        self.words = [words.hashes[words.first[i] : words.first[i + 1]] for i in filled]
        self.vocabulary = np.unique(words.hashes)
        self.threshold = threshold
        sizes = np.diff(words.first)[filled]
        self.least = np.maximum(1, np.ceil(threshold * sizes - 1e-6)).astype(np.int64)
        self.span = np.floor((3 - 2 * threshold) * sizes + 1e-6).astype(np.int64)
        self.together = np.minimum(TOGETHER, self.least)

    def look_up_rarest(self, counts: np.ndarray) -> None:
        """Choose the words to look up, given how often the vocabulary stands in the corpus.

        They are so many that a copy lacking as many words as it may still holds ``together`` of them.  The counts
        only save time: any choice finds the same copies.
        """
        chosen = []
        for own, least, together in zip(self.words, self.least, self.together, strict=True):
            at = np.searchsorted(self.vocabulary, own)
            rarest = at[np.lexsort((at, counts[at]))]
            chosen.append(np.unique(rarest[: len(own) - least + together]))
        self.item = np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])
        self.word = np.concatenate([np.zeros(0, np.int64), *chosen])

    def _places(self, texts: Words) -> Iterator[tuple[int, int, int, int]]:
        """Item, text, and the first word and the word after the last of each part that may hold a copy."""
        if not len(self.word) or not len(texts.hashes):
            return
        word = np.minimum(np.searchsorted(self.vocabulary, texts.hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[word] == texts.hashes)
        known = known[np.argsort(word[known], kind="stable")]
        ends = np.cumsum(np.bincount(word[known], minlength=len(self.vocabulary)))
        count = np.diff(ends, prepend=0)[self.word]
        total = np.cumsum(count)
        last_entry = np.searchsorted(self.item, np.arange(len(self.ids)), "right")
        low = 0
        while low < len(self.ids):  # whole items, as many as there is room for
            a = last_entry[low - 1] if low else 0
            before = total[a - 1] if a else 0
            high = max(low + 1, int(np.searchsorted(total[last_entry - 1], before + HITS, "right")))
            b = last_entry[high - 1]
            n = count[a:b]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found = np.repeat(ends[self.word[a:b]] - n, n) + nth
            keys = np.sort(np.repeat(self.item[a:b], n) * len(texts.hashes) + known[found])
            yield from self._close_together(*np.divmod(keys, len(texts.hashes)), texts)
            low = high

    def _close_together(self, item: np.ndarray, at: np.ndarray, texts: Words) -> Iterator[tuple[int, int, int, int]]:
        """Parts with enough looked-up words, given these by item and place; parts that overlap come as one."""
        last = np.arange(len(item)) + self.together[item] - 1
        inside = last < len(item)
        last = np.minimum(last, len(item) - 1)
        text = np.searchsorted(texts.first, at, "right") - 1
        close = np.flatnonzero(inside & (item[last] == item) & (text[last] == text) & (at[last] - at < self.span[item]))
        item, text, last, at = item[close], text[close], at[last[close]], at[close]
        begin = np.maximum(last - self.span[item] + 1, texts.first[text])
        end = np.minimum(at + self.span[item], texts.first[text + 1])
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (begin[1:] > end[:-1])
        new = np.flatnonzero(new)
        yield from zip(item[new].tolist(), text[new].tolist(), begin[new].tolist(), end[np.append(new[1:], len(item))[: len(new)] - 1].tolist(), strict=True)

    def matches(self, texts: Words) -> list[list[tuple[int, float, int, int]]]:
        """For each text, the items that align with it, each with its best similarity and where that copy first stands."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for i, text, begin, end in self._places(texts):
            item, span = self.words[i], int(self.span[i])
            own = np.unique(item)
            for a in range(begin, end, STRETCH):
                if best.get((text, i), (0.0,))[0] == 1:
                    break
                part = texts.hashes[a : min(end, a + STRETCH + span)]
                shared = np.cumsum(own[np.minimum(np.searchsorted(own, part), len(own) - 1)] == part)
                if max(shared[min(span, len(part)) - 1], (shared[span:] - shared[:-span]).max(initial=0)) < self.least[i]:
                    continue
                score, first, last = align(item, part)
                similarity = score / (MATCH * len(item))
                if similarity >= self.threshold and similarity > best.get((text, i), (0.0,))[0]:
                    best[text, i] = (similarity, int(a - texts.first[text]) + first, int(a - texts.first[text]) + last)
        out: list[list[tuple[int, float, int, int]]] = [[] for _ in texts.first[1:]]
        for (text, i), found in sorted(best.items()):
            out[text].append((self.ids[i], *found))
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Benchmark items that stand in documents.

    Returns ``doc``, the whole row of ``docs``, and ``leaks``: item_id, similarity (the alignment's score over
    that of an exact copy, 1 for such) and the copy's first word and word after the last.  Similarity
    must reach ``threshold``; 0.6 is about one changed word in four.  Case and punctuation don't count.

    Items go to the tasks in blocks of bounded size, whatever the benchmark's size.  Each block takes
    one pass to count its words in the corpus and one to find copies.  Null and empty texts and items
    match nothing.  Every copy counts, by chance or not: an item of one or two common words stands in many texts.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    words = items.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = int(words // BLOCK) + 1
    found = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    leaks = []
    for number in range(blocks):
        part = _Items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow(), threshold)

        def count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray = part.vocabulary) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(vocabulary), np.int64)
            for batch in batches:
                for piece in pieces(batch.column(0)):
                    hashes = _plain(piece).hashes
                    at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
                    if len(vocabulary):
                        counts += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["at", "n"])

        sums = found.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(part.vocabulary), np.int64)
        counts[sums["at"].to_numpy()] = sums["n"].to_numpy()
        part.look_up_rarest(counts)
        leaks.append(_search(part)(F.col("text")))
    return found.select("doc", F.concat(*leaks).alias("leaks"))


def _search(items: _Items):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))

    @F.arrow_udf("array<struct<item_id: bigint, similarity: double, first: bigint, last: bigint>>")
    def search(texts: pa.Array) -> pa.Array:
        names = ("item_id", "similarity", "first", "last")
        found = (leaks for piece in pieces(texts) for leaks in items.matches(_plain(piece)))
        return pa.array([[dict(zip(names, leak, strict=True)) for leak in leaks] for leaks in found], kind)

    return search
