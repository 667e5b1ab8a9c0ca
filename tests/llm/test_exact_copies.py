"""Equal texts against a plain grouping, with tries large and small."""

import hashlib
import random
from collections import defaultdict

import pytest

from feedvet.llm import exact_copies
from tests.llm.brute_force import LOWER

SCHEMA = "doc_id bigint, text string, digest string, owner string, copies int"  # the last three clash with inner names


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        digest = hashlib.sha256(text.encode()).digest()
        out += [(i, keep, len(ids), i is not None and i == keep, digest) for i in ids]
    return sorted(out, key=repr)


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", 1) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies in other letter case, long common beginnings, nulls, empty texts and one text of a third of all rows."""
    r = random.Random(3)
    texts = ["".join(r.choices("ab", k=r.randrange(12))) for _ in range(150)]
    texts += ["start " * 200 + t for t in texts[:60]] + [t.upper() for t in texts[:40]] + ["Same words"] * 150
    texts += [None, "", None, "É", "é", "\0", "x" * 3_000_000, "x" * 2_999_999 + "y", "X" * 3_000_000]
    rows = list(enumerate(texts))
    return rows + rows[:5] + [(None, "Same words"), (None, "nobody's"), (None, "nobody's")]


def found(df):
    return sorted((tuple(r[:4]) + (bytes(r[4]),) for r in df.collect()), key=repr)


@pytest.mark.parametrize("limit", [exact_copies.TRIE_BYTES, 50_000])
def test_groups_equal_texts(spark, rows, limit):
    assert found(exact_copies.find_copies(table(spark, rows), limit=limit)) == plain(rows)


def test_rows_that_stay(spark, rows):
    kept = exact_copies.drop_copies(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "digest", "owner", "copies"]
    want = sorted((i, t) for i, t in rows if i is not None and (i, True) in {(p[0], p[3]) for p in plain(rows)})
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(want, key=lambda x: x[0])
    first = exact_copies.find_copies(table(spark, [(7, "a"), (3, "A"), (5, "b")]), keep_largest=False)
    assert {r.doc_id: r.keep_id for r in first.collect()} == {7: 3, 3: 3, 5: 5}


def test_no_rows(spark):
    assert exact_copies.find_copies(table(spark, [])).collect() == []


def test_trie_splits_stretches():
    trie = exact_copies.Trie(largest=False)
    for i, text in enumerate([b"romane", b"romanus", b"roman", b"rubens", b"roman", b"zeta"]):
        trie.add(text, i, 1)
    assert trie.largest_branch() == b"r" and trie.texts == 5
    assert sorted(trie.cut(b"r")) == [(b"roman", 2, 2), (b"romane", 0, 1), (b"romanus", 1, 1), (b"rubens", 3, 1)]
    assert trie.texts == 1 and list(trie.cut(b"r")) == []
