"""Linking documents whose sets of word n-grams are nearly the same, without losing a link.

If the shingles of all documents are put in one global order, two sets that are similar enough share
one of their first few shingles (their prefixes), whatever the order is.  Documents are brought together by their
prefixes in one order; pairs must then also share a prefix in other orders; what is left is compared
in full.  All orders put shingles that many documents have last, so prefixes are made of rare ones.

Copies count once.  Each document is compared with one of those that it shares prefix shingles with first;
after that only documents that are not yet connected are compared with each other, so a large
group of near copies doesn't cost the square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.llm.components import components
from feedvet.llm.words import Words, mix, pieces, runs, small_batches
from feedvet.workspace import stored

COMMON = 1 << 18  # shingles known to be frequent
COUNTED_TOGETHER = 10_000  # documents
PRINT = 16  # 64-bit numbers in a document's print
SHORT_PRINT = 4
ORDERS = (0x51ED2701, 0x2545F491, 0x6C078965)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    row = 0
    for piece in pieces(column):
        words = Words(piece)
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            yield row, np.unique(runs(words.hashes[low:high], size))
            row += 1


def common_shingles(docs: DataFrame, size: int, share: float = 0.0003) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles over all documents, sorted by hash, with their counts.

    A task reports the shingles that ``share`` of some ``COUNTED_TOGETHER`` documents in a row have, so any shingle
    of that share overall is reported somewhere.  The result only shapes the orders: links never depend on it.
    """

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        least = int(np.ceil(max(3, share * len(sets))))
        seen = np.concatenate([np.zeros(0, np.uint64), *sets])
        sets.clear()
        seen.sort()
        found = np.unique(seen[: max(0, len(seen) - least + 1)][seen[least - 1 :] == seen[: max(0, len(seen) - least + 1)]])
        n = np.searchsorted(seen, found, "right") - np.searchsorted(seen, found)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        for batch in batches:
            for _, s in _sets(batch.column(0), size):
                sets.append(s)
                if len(sets) == COUNTED_TOGETHER:
                    yield often(sets)
        yield often(sets)

    counts = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    with small_batches(docs.sparkSession):
        table = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    hashes, n = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order]


class _Similarity:
    """What a Jaccard similarity of ``part / whole`` or more means for sets of given sizes."""

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole

    def prefix(self, n: int) -> int:
        return n - -(-self.part * n // self.whole) + 1

    def sizes_fit(self, a: Column, b: Column) -> Column:
        return F.least(a, b) * self.whole >= F.greatest(a, b) * self.part

    def enough(self, common: Column, a: Column, b: Column) -> Column:
        return common * (self.part + self.whole) >= (a + b) * self.part

    def not_too_different(self, different: Column, a: Column, b: Column) -> Column:
        return different * (self.part + self.whole) <= (a + b) * (self.whole - self.part)


def _prefix(shingles: np.ndarray, order: int, common: tuple[np.ndarray, np.ndarray], length: int) -> np.ndarray:
    hashes, counts = common
    weight = np.zeros(len(shingles), np.int64)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
        weight = np.where(hashes[at] == shingles, counts[at], 0)
    return shingles[np.lexsort((mix(shingles ^ np.uint64(order)), weight))[:length]]


def _print(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of 1024 parts of all shingles: whether the set has an odd number there.

    Where two prints differ the sets differ, so the bits that differ are at most as many as the shingles.
    """
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * PRINT) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _spread(shingles: np.ndarray) -> np.ndarray:
    """Of a set too large for its print: how many shingles it has in each of 1024 parts of all shingles.

    Where two counts differ, at least as many shingles differ.  Smaller sets have no counts.
    """
    if len(shingles) <= 64 * PRINT:
        return np.zeros(0, np.int64)
    return np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * PRINT)


def _stored(df: DataFrame, name: str) -> DataFrame:
    with small_batches(df.sparkSession):
        return stored(df, name)


def link_similar(docs: DataFrame, size: int = 5, part: int = 4, whole: int = 5) -> DataFrame:
    """Groups of documents connected by links; two link when ``whole * common >= part * all`` of their shingles.

    A shingle is ``size`` words in a row; a text of fewer words is one shingle.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to, for each row of ``docs``.
    Texts without words, null ones included, link with nothing.  Rows that share a ``doc_id`` are one
    document that has the links of all of them.  Rows without ``doc_id`` link with nothing and get no component.
    """
    similar = _Similarity(part, whole)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, prefixes, prints = [], [], [], [], []
            for _, s in _sets(batch.column(1), size):
                n.append(len(s))
                one.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(s ^ np.uint64(ORDERS[1])).sum(dtype=np.uint64).view(np.int64)))
                prefixes.append(_prefix(s, ORDERS[0], common.value, similar.prefix(len(s)) if len(s) else 0).view(np.int64))
                prints.append(_print(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(prints, pa.list_(pa.int64()))],
                names=["doc_id", "n", "one", "two", "prefix", "print"],
            )

    schema = "doc_id bigint, n bigint, one bigint, two bigint, prefix array<bigint>, print array<bigint>"
    described = _stored(texts.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(describe, schema), "sets")
    # Documents with the same set are one node, named by the smallest doc_id.
    same = ["n", "one", "two"]
    nodes = _stored(
        described.where("n > 0 AND doc_id IS NOT NULL").groupBy(*same, "prefix", "print").agg(F.min("doc_id").alias("node")), "nodes"
    )
    places = nodes.select("node", "n", F.posexplode("prefix").alias("place", "shingle"))
    meeting = places.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = _stored(places.join(meeting.drop("last"), "shingle"), "shared")

    prints = nodes.select("node", "n", "print")
    # First each document meets one of those it shares prefix shingles with: as many pairs as documents.
    spokes = shared.where("node <> hub").groupBy(F.col("node").alias("b")).agg(F.min("hub").alias("a"))
    links = _verified(_similar_prints(spokes, prints, similar), texts, size, similar, common)
    groups = components(links)

    # Pairs that are still apart: one of them isn't in the group of the shingle's hub.
    group = groups.select(F.col("node").alias("member"), "component")
    placed = (
        shared.join(group, F.col("node") == F.col("member"), "left")
        .select("shingle", "node", "n", "place", "hub", F.coalesce("component", "node").alias("group"))
        .join(group, F.col("hub") == F.col("member"), "left")
        .select("shingle", "node", "n", "place", "hub", "group", F.coalesce("component", "hub").alias("hub_group"))
    )
    placed = _stored(placed, "placed")
    # Short prints go along where anything is apart, so that a passage which many documents share makes few pairs.
    unsettled = placed.where("`group` <> hub_group").select("shingle").distinct()
    placed = _stored(placed.join(unsettled, "shingle", "left_semi").join(prints.select("node", _folded(F.col("print")).alias("print")), "node"), "unsettled")
    a, b = placed.where("`group` <> hub_group").alias("a"), placed.alias("b")
    left = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    apart = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.group") != F.col("b.group"))
        & ((F.col("a.node") < F.col("b.node")) | (F.col("b.group") == F.col("b.hub_group")))
        & similar.sizes_fit(F.col("a.n"), F.col("b.n"))
        & similar.enough(left, F.col("a.n"), F.col("b.n"))
        & similar.not_too_different(_different_bits(F.col("a.print"), F.col("b.print"), SHORT_PRINT), F.col("a.n"), F.col("b.n")),
    ).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    more = _verified(_similar_prints(apart, prints, similar), texts, size, similar, common)
    groups = components(links.unionByName(more))

    named = nodes.select(*same, "node").join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    # A doc_id on rows with different texts belongs to the lowest of their groups' ids, which links made one.
    return described.drop("prefix", "print").join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id").alias("component_id")
    )


def _different_bits(a: Column, b: Column, size: int = PRINT) -> Column:
    return sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(size))


def _folded(print_: Column) -> Column:
    """A short print, whose bits differ no more than the sets do either."""
    numbers = [F.get(print_, F.lit(i)) for i in range(PRINT)]
    return F.array(*[reduce(Column.bitwiseXOR, numbers[i::SHORT_PRINT]) for i in range(SHORT_PRINT)])


def _similar_prints(pairs: DataFrame, prints: DataFrame, similar: _Similarity) -> DataFrame:
    """Leave out pairs whose sizes or prints show that they can't be similar; sizes first, as prints are long."""
    for side in ("a", "b"):
        pairs = pairs.join(prints.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}")), side)
    pairs = pairs.where(similar.sizes_fit(F.col("n_a"), F.col("n_b")))
    for side in ("a", "b"):
        pairs = pairs.join(prints.select(F.col("node").alias(side), F.col("print").alias(f"print_{side}")), side)
    bits, sizes = _different_bits(F.col("print_a"), F.col("print_b")), (F.col("n_a"), F.col("n_b"))
    return _stored(pairs.where(similar.not_too_different(bits, *sizes)).select("a", "b"), "pairs")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, similar: _Similarity, common) -> DataFrame:
    """The pairs that are similar: they share prefixes in the other orders, and enough of all their shingles."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece_start, piece in _slices(batch):
                sets = [s for _, s in _sets(piece, size)]
                lengths = [similar.prefix(len(s)) for s in sets]
                columns = [[_prefix(s, o, common.value, p).view(np.int64) for s, p in zip(sets, lengths, strict=True)] for o in ORDERS[1:]]
                columns += [[s.view(np.int64) for s in sets], [_spread(s) for s in sets]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece_start, len(piece)), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(c, pa.list_(pa.int64())) for c in columns)],
                    names=["node", "n", "second", "third", "shingles", "spread"],
                )

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    rows = texts.join(wanted, F.col("doc_id") == F.col("node")).select("node", "text")
    schema = "node bigint, n bigint, second array<bigint>, third array<bigint>, shingles array<bigint>, spread array<bigint>"
    sets = _stored(rows.mapInArrow(build, schema), "compared")
    # Prints of large sets say little; their counts spare most pairs of them the move of whole sets.
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.struct("n", "spread").alias(f"counts_{side}")), side)
    a, b = F.col("counts_a"), F.col("counts_b")
    gaps = F.zip_with(a["spread"], b["spread"], lambda x, y: F.coalesce(F.abs(x - y), F.lit(0)))
    different = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)
    pairs = pairs.where(similar.not_too_different(different, a["n"], b["n"])).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.struct("second", "third", "shingles").alias(f"set_{side}")), side)
    a, b = F.col("set_a"), F.col("set_b")
    near = F.arrays_overlap(a["second"], b["second"]) & F.arrays_overlap(a["third"], b["third"])
    shared = F.size(F.array_intersect(a["shingles"], b["shingles"]))
    return _stored(
        pairs.where(near).where(similar.enough(shared, F.size(a["shingles"]), F.size(b["shingles"]))).select("a", "b"), "links"
    )


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    at = 0
    for piece in pieces(batch.column(1)):
        yield at, piece
        at += len(piece)
