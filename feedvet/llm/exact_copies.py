"""Finding documents whose whole texts are equal, with tries of texts that know each text's owner.

Texts are dealt out by length and content hash, so that equal ones meet.  There they enter a radix
trie with compressed paths: a text ends at a node of its own, which counts its copies and keeps the
identifier of the one that owns them.  Tries also collapse copies before they move, so a text that a
third of all documents share is sent once for each task, not once for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedvet.workspace import stored

TRIE_BYTES = 96 << 20  # text that a trie may hold; beyond it, whole subtrees leave for another pass
BATCH_BYTES = 4 << 20
COMMON = 1000  # a text is common if more than one document in so many has it; there are fewer such texts than this


class Node:
    """A stretch of text, the stretches that may follow it and, where a text ends, its owner and its number of copies."""

    __slots__ = ("copies", "label", "next", "owner")

    def __init__(self, label: bytes):
        self.label, self.next, self.owner, self.copies = label, {}, None, 0


def _common_prefix(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Whole texts with the owner of each: the largest or the smallest identifier among its copies."""

    def __init__(self, largest: bool):
        self.root, self.choose = Node(b""), max if largest else min
        self.held: dict[bytes, int] = {}  # bytes of text below each branch of the root
        self.texts = 0

    def add(self, text: bytes, owner, copies: int) -> None:
        node, at, first = self.root, 0, text[:1]
        while at < len(text):
            key = text[at : at + 1]
            child = node.next.get(key)
            if child is None:
                child = node.next[key] = Node(text[at:])
                self.held[first] = self.held.get(first, 0) + len(child.label)
            elif not text.startswith(child.label, at):
                same = _common_prefix(child.label, text, at)
                upper = node.next[key] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.next[child.label[:1]] = child
                child = upper
            node, at = child, at + len(child.label)
        self.texts += node.copies == 0
        node.copies += copies
        if owner is not None:
            node.owner = owner if node.owner is None else self.choose(node.owner, owner)

    def cut(self, first: bytes) -> Iterator[tuple[bytes, object, int]]:
        """Take out all texts that begin with a byte: text, owner and copies."""
        branch = self.root.next.pop(first, None)
        self.held.pop(first, None)
        waiting = [(b"", branch)] if branch else []
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.copies:
                self.texts -= 1
                yield text, node.owner, node.copies
            waiting += [(text, child) for child in node.next.values()]

    def largest_branch(self) -> bytes:
        return max(self.held, key=self.held.get)


def _collapse(batches: Iterator[pa.RecordBatch], limit: int, largest: bool, finish: bool) -> Iterator[pa.RecordBatch]:
    """One row for each text of (text, owner, copies); its text is left out where nothing can be added any more.

    A subtree that leaves early to free memory is marked, and all its rows keep their texts.
    """
    trie, left, kind = Trie(largest), set(), None

    def rows(texts: Iterator[tuple[bytes, object, int]], whole: bool) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for text, owner, copies in texts:
            block.append((len(text), hashlib.sha256(text).digest(), None if whole else text, owner, copies))
            size += len(text) + 100
            if size > BATCH_BYTES:
                yield batch(block)
                block, size = [], 0
        if block:
            yield batch(block)

    def batch(block: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.binary(), pa.binary(), kind, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(values, t) for values, t in zip(zip(*block, strict=True), kinds, strict=True)],
            names=["length", "digest", "text", "owner", "copies"],
        )

    for incoming in batches:
        kind = incoming.schema.field(1).type
        columns = (incoming.column(0), incoming.column(1).to_pylist(), incoming.column(2).to_pylist())
        for text, owner, copies in zip(*columns, strict=True):
            trie.add(text.as_py(), owner, copies)
        while trie.texts > 1 and sum(trie.held.values()) > limit:
            first = trie.largest_branch()
            left.add(first)
            yield from rows(trie.cut(first), whole=False)
    if trie.root.copies:  # the empty text
        yield from rows(iter([(b"", trie.root.owner, trie.root.copies)]), whole=finish)
    for first in list(trie.root.next):
        yield from rows(trie.cut(first), whole=finish and first not in left)


def _owners(texts: DataFrame, largest: bool, limit: int) -> DataFrame:
    """``digest``, ``owner`` and ``copies`` of each different text of (text, owner, copies)."""
    spark = texts.sparkSession
    schema = f"length bigint, digest binary, text binary, owner {texts.schema['owner'].dataType.simpleString()}, copies bigint"
    waiting = texts.mapInArrow(lambda batches: _collapse(batches, limit, largest, finish=False), schema)
    found, tasks = [], None
    while True:
        dealt = waiting.repartition(*([tasks] if tasks else []), "length", "digest").select("text", "owner", "copies")
        merged = stored(dealt.mapInArrow(lambda batches: _collapse(batches, limit, largest, finish=True), schema), "copies")
        found.append(merged.where("text IS NULL").select("digest", "owner", "copies"))
        waiting = merged.where("text IS NOT NULL")
        if waiting.isEmpty():
            break
        tasks = 4 * (tasks or int(spark.conf.get("spark.sql.shuffle.partitions")))  # fewer texts a task
    owners = found[0]
    for more in found[1:]:
        owners = owners.unionAll(more)
    return owners


@F.arrow_udf(BinaryType())
def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_py().lower()).digest() for text in texts], pa.binary())


@F.arrow_udf(BinaryType())
def _lower(texts: pa.Array) -> pa.Array:
    return pa.array([text.as_py().lower() for text in texts], pa.binary())


def find_copies(docs: DataFrame, keep_largest: bool = True, limit: int = TRIE_BYTES) -> DataFrame:
    """Say for each document which one of those with an equal text stays.

    Texts are equal if they are identical once A-Z are read as a-z; a null text counts as empty.
    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group, or the smallest), ``group_size``,
    ``kept`` and ``digest`` (SHA-256 of the lower-cased text), a row for each row of ``docs``.

    Rows that repeat both ``doc_id`` and text count one by one and stay or go together.  A row without
    ``doc_id`` counts too but never stays; ``keep_id`` is null if no row of its group has one.  An empty
    table gives no rows; columns other than ``doc_id`` and ``text`` don't matter.  ``limit`` is how many
    bytes of text a task holds at a time; more of them only take further passes.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    one = F.lit(1).cast("bigint").alias("copies")
    owners = _owners(docs.select(_lower(text).alias("text"), F.col("doc_id").alias("owner"), one), keep_largest, limit)
    total = owners.agg(F.sum("copies")).first()[0] or 0
    rows = docs.select("doc_id", _digest(text).alias("digest"))
    # Common texts, of which there are few, are looked up in place; so no task gets all documents of one text.
    common = owners.where(F.col("copies") * COMMON > total).select("digest", F.struct("owner", "copies").alias("common"))
    rare = owners.where(F.col("copies") * COMMON <= total).select(F.col("digest").alias("rare_digest"), F.struct("owner", "copies").alias("rare"))
    spread = F.concat("digest", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    group = F.coalesce("common", "rare")
    return (
        rows.join(F.broadcast(common), "digest", "left")
        .join(rare, F.col("rare_digest") == F.when(F.col("common").isNull(), F.col("digest")).otherwise(spread), "left")
        .select(
            "doc_id",
            group["owner"].alias("keep_id"),
            group["copies"].alias("group_size"),
            F.coalesce(F.col("doc_id") == group["owner"], F.lit(False)).alias("kept"),
            "digest",
        )
    )


def drop_copies(docs: DataFrame, keep_largest: bool = True) -> DataFrame:
    """The rows of ``docs`` that stay where texts are equal; see :func:`find_copies`.  Rows without ``doc_id`` go."""
    copies = find_copies(docs, keep_largest).where("kept").select("doc_id", F.col("digest").alias("_kept_digest"))
    digest = _digest(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), digest.alias("digest"))
    same = (F.col("doc.doc_id") == copies["doc_id"]) & (F.col("digest") == F.col("_kept_digest"))
    return marked.join(copies, same, "left_semi").select("doc.*")
