"""Token alignment against a plain version that encodes whole texts with the vocabularies' own libraries."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedvet.llm import token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FIRST, SECOND = (FOLDER / "byte_bpe_50k.json").read_text("utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes()


def ends(tokens):
    at, out = 0, {}
    for i, token in tokens:
        at += len(token)
        out[at] = i
    return out


def plain(texts):
    a, b = Tokenizer.from_str(FIRST), sentencepiece.SentencePieceProcessor(model_proto=SECOND)
    a.encode_special_tokens = True
    a_bytes, b_bytes = token_alignment.byte_level(FIRST).bytes, token_alignment.sentence_pieces(SECOND).bytes
    rows, links = [], Counter()
    for text in texts:
        own = [(i, a_bytes[i]) for i in a.encode(f" {text or ''}", add_special_tokens=False).ids]
        other = [(i, b_bytes[i]) for i in b.encode(text or "")]
        whole = f" {text or ''}".encode()
        if not text or b"".join(t for _, t in own) != whole or b"".join(t for _, t in other) != whole:
            own, other = [], []
        at_a, at_b = ends(own), ends(other)
        groups, left, right = [], [], []
        for place in sorted({*at_a, *at_b}):
            left += [str(at_a[place])] if place in at_a else []
            right += [str(at_b[place])] if place in at_b else []
            if place in at_a and place in at_b:
                groups.append(f"{','.join(left)}|{','.join(right)}")
                left, right = [], []
        pairs = [(at_a[p], at_b[p]) for p in at_a if p in at_b]
        links.update(pairs)
        rows.append((len(own), len(other), ";".join(groups), pairs))
    best = Counter()
    for (_, i), n in links.items():
        best[i] = max(best[i], n)
    return {
        i: (n_a, n_b, len(pairs), groups, sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs))
        for i, (n_a, n_b, groups, pairs) in enumerate(rows)
    }


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = ["the", "The", "tokenizer", "naïve", "日本語", "x1y2", "don't", "<|endoftext|>", "<s>", "<0x41>", "...", "\n\n", "  ", "\t", "😀", "12345", "Straße", "\0", "\r\n"]
    out = [" ".join(r.choices(words, k=r.randrange(1, 60))) for _ in range(60)]
    out += [None, "", " ", "  two", "end ", "▁", "a▁b", "same text", "same text", "same text", "é" * 50, "é", " ", " x"]
    return [*out, "a few words, again and again. " * 9000, " " * 300_000 + "x", "ab" * 150_000]


def test_alignment(spark, texts, monkeypatch):
    want = plain(texts)
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_first int, links string").repartition(4)
    for records, fan_in in ((token_alignment.RUN_RECORDS, token_alignment.FAN_IN), (50, 3)):  # also many small runs
        monkeypatch.setattr(token_alignment, "RUN_RECORDS", records)
        monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
        got = {r.doc_id: (r.n_first, r.n_second, r.n_groups, r.groups, r.n_best, r.count_sum) for r in token_alignment.align(docs, FIRST, SECOND).collect()}
        assert got == want


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align(docs, FIRST, SECOND).collect() == []


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="order of their merges"):
        token_alignment.byte_level('{"model": {"vocab": {"a": 5, "b": 6, "ab": 1}, "merges": ["a b"]}}')
