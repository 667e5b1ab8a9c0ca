"""How the tokens of two tokenizers line up in a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two are linked,
and the text falls into groups between such places.  How often each pair of tokens is linked in the
whole corpus tells which token of one vocabulary best stands for one of the other.

Pairs are counted outside of memory.  Tasks sort the records of their documents by pair and write them
in compressed runs, dealt out by the second token.  Runs are merged by a heap, a bounded number at a
time; as all pairs of a second token come one after another, its highest count is known as soon as
it ends.  The counts then stream back to the documents, which were stored with their links.
A linked pair always ends in the same bytes, so there are at most as many pairs as both vocabularies
have bytes, however large the corpus is; that is why counts can be sent to every task.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedvet.llm.words import pieces
from feedvet.workspace import stored

PIECE_BYTES = 256 << 10
SEGMENT = 1 << 16  # characters after which a text is cut at the next place that no token spans
UNBROKEN = 1 << 18  # characters without such a place that the faster library can surely take
RUN_RECORDS = 1 << 20  # records that a task sorts at a time
DEALS = 32  # parts of the second vocabulary that are counted apart
FAN_IN = 256  # runs merged at a time
ROWS = 256  # documents whose links are looked at together
RECORD = np.dtype([("pair", "<i8"), ("links", "<i8")])

# How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BREAK = re.compile(r"(?<=\w)(?= \w)")


@dataclass(frozen=True)
class Tokens:
    """The bytes of each token, and a function that encodes texts which begin with a space."""

    bytes: list[bytes]
    encode: Callable[[list[str]], list[list[int]]]


def byte_level(file: str) -> Tokens:
    """Tokens of a byte-level vocabulary, given as the JSON text of a tokenizer file."""
    model = json.loads(file)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves, the others from 256 on
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
    if [model["vocab"][token] for token in merged] != list(range(256, 256 + len(model["merges"]))):
        raise ValueError("the tokens of a byte-level vocabulary must be numbered in the order of their merges")
    ranks = {token: i for token, i in ranks.items() if i < 256 + len(model["merges"])}
    fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cache
    def slow() -> Tokenizer:
        loaded = Tokenizer.from_str(file)
        loaded.encode_special_tokens = True
        return loaded

    def one(text: str) -> list[int]:
        return fast.encode_ordinary(text) if len(text) < UNBROKEN else slow().encode(text, add_special_tokens=False).ids

    return Tokens([token for token, _ in sorted(ranks.items(), key=itemgetter(1))], lambda texts: [one(text) for text in texts])


def sentence_pieces(model: bytes) -> Tokens:
    """Tokens of a sentence-piece model that puts a space before each text."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    own = [bytes([int(n[3:5], 16)]) if loaded.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    if any(b" " in token.lstrip(b" ") for token in own):
        raise ValueError("no piece may hold a space after another character")
    return Tokens(own, lambda texts: loaded.encode([text[1:] for text in texts], num_threads=1))


def _segments(text: str) -> list[str]:
    """A text with a space before it, cut before single spaces between words; no token spans such a place."""
    text, out, at = f" {text}", [], 0
    while len(text) - at > SEGMENT and (place := _BREAK.search(text, at + SEGMENT)):
        out.append(text[at : place.start()])
        at = place.start()
    return [*out, text[at:]]


class Aligner:
    """Lines up the tokens of two vocabularies, for many texts at once."""

    def __init__(self, first: Tokens, second: Tokens):
        self.sides = (first, second)
        self.lengths = [np.array([len(b) for b in side.bytes], np.int64) for side in self.sides]
        most = max(len(side.bytes) for side in self.sides)
        self.width = len(str(most))
        self.digits = np.array([str(i) for i in range(most)], f"S{self.width}").view(np.uint8).reshape(most, self.width)

    def _encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both vocabularies, all tokens and how many each text has: none where they don't give back its bytes."""
        segments = [_segments(text) if text else [] for text in texts]
        flat, tokens = list(chain.from_iterable(segments)), []
        for side in self.sides:
            encoded = iter(side.encode(flat))
            tokens.append([list(chain.from_iterable(next(encoded) for _ in own)) for own in segments])
        whole = [
            bool(text) and all(b"".join(map(side.bytes.__getitem__, own[i])) == b" " + text.encode() for side, own in zip(self.sides, tokens, strict=True))
            for i, text in enumerate(texts)
        ]
        out = []
        for own in tokens:
            counts = np.array([len(t) if ok else 0 for t, ok in zip(own, whole, strict=True)], np.int64)
            out.append((np.fromiter(chain.from_iterable(t for t, ok in zip(own, whole, strict=True) if ok), np.int64, counts.sum()), counts))
        return out

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """For each text what :func:`align` returns of it, and ``links``: its linked pairs, as compressed records sorted by pair."""
        (a, n_a), (b, n_b) = self._encode(texts)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        at_a, at_b = np.zeros(ends_a[-1] + 1 if len(a) else 1, bool), np.zeros(ends_b[-1] + 1 if len(b) else 1, bool)
        at_a[ends_a], at_b[ends_b] = True, True
        last_a, last_b = np.flatnonzero(at_b[ends_a]), np.flatnonzero(at_a[ends_b])  # the tokens that end each group
        before_a, before_b = np.concatenate([[0], last_a + 1]), np.concatenate([[0], last_b + 1])

        # Each group's text: its first tokens, a bar, its second tokens, and a semicolon if the text goes on.
        written = np.zeros((len(a) + len(b), self.width + 1), np.uint8)
        place_a = np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))
        place_b = np.arange(len(b)) + np.repeat(before_a[1:], np.diff(before_b))
        written[place_a, :-1], written[place_b, :-1] = self.digits[a], self.digits[b]
        written[:, -1] = ord(",")
        written[place_a[last_a], -1], written[place_b[last_b], -1] = ord("|"), ord(";")
        to_b = np.cumsum(n_b)
        written[place_b[to_b[n_b > 0] - 1], -1] = 0
        used = written > 0
        sizes = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
        offsets = np.concatenate([[0], sizes[np.cumsum(n_a + n_b)]]).astype(np.int32)
        groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(written[used]))
        starts = np.concatenate([[0], np.searchsorted(last_b, to_b)])
        pairs, pack = b[last_b] << 32 | a[last_a], zstandard.ZstdCompressor(1).compress
        links = [pack(_records(*np.unique(pairs[low:high], return_counts=True)).tobytes()) for low, high in pairwise(starts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(np.diff(starts)), groups, pa.array(links, pa.binary())],
            names=["n_first", "n_second", "n_groups", "groups", "links"],
        )


def _records(pairs: np.ndarray, links: np.ndarray) -> np.ndarray:
    out = np.empty(len(pairs), RECORD)
    out["pair"], out["links"] = pairs, links
    return out


def _unpacked(runs: pa.Array) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(run), RECORD) for run in runs.to_pylist()]


def _read(run: bytes) -> Iterator[tuple[int, int]]:
    """The records of a run, a few at a time."""
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while block := reader.read(4096 * RECORD.itemsize):
            yield from np.frombuffer(block, RECORD).tolist()


def _merged(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Each pair of sorted runs once, in order, with all its links."""
    for pair, same in groupby(heapq.merge(*map(_read, runs)), itemgetter(0)):
        yield pair, sum(links for _, links in same)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the records of many documents by pair, second token first, and write them in runs by second token."""
    waiting = []

    def flush() -> pa.RecordBatch:
        # Documents of a run that share a pair make one record, so a pair that all of them have weighs no more than others.
        records = np.sort(np.concatenate(waiting), order="pair")
        begins = np.flatnonzero(np.diff(records["pair"], prepend=-1))
        records = _records(records["pair"][begins], np.add.reduceat(records["links"], begins))
        deals = (records["pair"] >> 32) % DEALS
        pack, own = zstandard.ZstdCompressor(1).compress, np.unique(deals)
        return pa.RecordBatch.from_arrays(
            [pa.array(own, pa.int32()), pa.array([pack(records[deals == i].tobytes()) for i in own], pa.binary())], names=["deal", "run"]
        )

    for batch in batches:
        for part in range(0, batch.num_rows, ROWS):
            waiting += [own for own in _unpacked(batch.column(0).slice(part, ROWS)) if len(own)]
            if sum(map(len, waiting)) > RUN_RECORDS:
                yield flush()
                waiting = []
    if waiting:
        yield flush()


def _one_run(runs: pa.Table) -> pa.Table:
    records = np.fromiter(_merged(runs["run"].to_pylist()), RECORD)
    return pa.table({"deal": runs["deal"][:1], "run": pa.array([zstandard.compress(records.tobytes(), 1)], pa.binary())})


def _counts(runs: pa.Table) -> pa.Table:
    """Count each pair, and mark the most frequent ones of each second token."""
    pairs, links, best = [], [], []
    for _, own in groupby(_merged(runs["run"].to_pylist()), lambda record: record[0] >> 32):
        records = list(own)
        most = max(n for _, n in records)
        for pair, n in records:
            pairs.append(pair), links.append(n), best.append(n == most)
    return pa.table({"pair": pa.array(pairs, pa.int64()), "links": pa.array(links, pa.int64()), "best": pa.array(best, pa.bool_())})


def count_pairs(links: DataFrame) -> DataFrame:
    """``pair``, its number of ``links`` and whether it is the ``best`` of its second token (ties are), from the records of documents."""
    runs = links.select("links").mapInArrow(_runs, "deal int, run binary")
    while True:
        runs = stored(runs, "runs")
        most = runs.groupBy("deal").count().agg(F.max("count")).first()[0] or 0
        if most <= FAN_IN:
            return runs.groupBy("deal").applyInArrow(_counts, "pair bigint, links bigint, best boolean")
        part = F.pmod(F.xxhash64("run"), F.lit(2 * most // FAN_IN))
        runs = runs.groupBy("deal", part).applyInArrow(lambda _, table: _one_run(table), "deal int, run binary")


def align(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Line up the tokens of two tokenizers in each document.

    ``first`` is the JSON text of a byte-level tokenizer file and ``second`` a sentence-piece model.  Returns, a row
    for each row of ``docs``, ``doc_id`` and

    * ``n_first`` and ``n_second``, its numbers of tokens,
    * ``n_groups``, the number of places where tokens of both end, and thus of links,
    * ``groups``, the tokens between these places as text: ``a1,a2|b1;a3|b2,b3``,
    * ``n_best``, how many of its links are the most frequent ones of their second token in all documents,
    * ``count_sum``, the sum over its links of how often their pair is linked in all documents.

    Both see the text with a space before it.  A text that is null or empty, or whose bytes the tokens of either don't
    give back, has no tokens and counts nowhere.  Repeated rows count each time.  Long texts are encoded in parts, cut
    where no token can span; only a text without a single space between words is encoded at once.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(first), sentence_pieces(second))
        for batch in batches:
            at = 0
            for piece in pieces(batch.column(1), PIECE_BYTES):
                found = aligner.align(piece.to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(piece)), *found.columns], names=["doc_id", *found.schema.names])
                at += len(piece)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_first bigint, n_second bigint, n_groups bigint, groups string, links binary"
    aligned = stored(docs.select("doc_id", "text").mapInArrow(encode, schema), "tokens", compression="zstd")

    counts = count_pairs(aligned).toArrow().sort_by("pair")  # no more rows than both vocabularies have bytes
    pairs, links, best = (counts[name].to_numpy() for name in ("pair", "links", "best"))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def counted(own: pa.Array) -> pa.Array:
        sums = np.zeros((2, len(own)), np.int64)
        for low in range(0, len(own), ROWS):
            for i, records in enumerate(_unpacked(own.slice(low, ROWS)), low):
                at = np.searchsorted(pairs, records["pair"])
                sums[:, i] = records["links"][best[at]].sum(), (links[at] * records["links"]).sum()
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    return aligned.select(
        "doc_id", "n_first", "n_second", "n_groups", "groups", counted("links").alias("counted")
    ).select("doc_id", "n_first", "n_second", "n_groups", "groups", "counted.*")
