"""Text files as feeds, and the texts that runs write, on made-up lines in fresh folders."""

import os

import pytest
from feedvet.operators.merge import dedupe_deliveries
from feedvet.operators.sinks import rejected_entries
from feedvet.sources.lines import read_lines, read_placed_lines, with_source_file
from tests.helpers import check


@pytest.fixture()
def small_splits(spark):
    """Splits of 50 bytes, so that short files have several."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "50")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as out:
        out.write(content)


def _placed(content):
    """Each line and the bytes before it; lines end at LF or CRLF."""
    at, out = 0, []
    for line in content.removesuffix(b"\n").split(b"\n") if content else []:
        out.append((at, line.removesuffix(b"\r").decode()))
        at += len(line) + 1
    return out


def test_lines_of_text_files(spark, workdir):
    _write(f"{workdir}/in", "a.jsonl", b'{"a": 1}\n\n  \r\nlast')
    rows = read_lines(spark, f"{workdir}/in").collect()
    assert [r["line"] for r in rows] == ['{"a": 1}', "", "  ", "last"]
    assert {r["source_file"].rpartition("/")[2] for r in rows} == {"a.jsonl"}
    assert all(r["byte_offset"] is None and r["received_at"] is not None for r in rows)
    names = with_source_file(spark.read.text(f"{workdir}/in"), full_path=False).select("source_file").distinct().collect()
    assert [r["source_file"] for r in names] == ["a.jsonl"]


def test_offsets_are_the_bytes_before_each_line(spark, workdir, small_splits):
    files = {
        "short.jsonl": b"x\ny",
        "lines.jsonl": b"".join(b"line %d %s\n" % (i, b"z" * (i * 7 % 23)) for i in range(60)),
        "ends.jsonl": "äöü 1\r\n\r\n\n\nstill\rone line\r\n".encode() * 12,
        "long.jsonl": b"a\n" + b"b" * 400 + b"\nc\n",  # one line over several splits
        "empty.jsonl": b"",
    }
    for name, content in files.items():
        _write(f"{workdir}/in", name, content)
    placed = read_placed_lines(spark, f"{workdir}/in")
    assert spark.read.text(f"{workdir}/in").rdd.getNumPartitions() > 20
    found = {name: [] for name in files}
    for r in placed.collect():
        found[r["source_file"].rpartition("/")[2]].append((r["byte_offset"], r["line"]))
    assert {name: sorted(rows) for name, rows in found.items()} == {name: _placed(c) for name, c in files.items()}
    # A file read twice is one delivery, and no line of it is lost, with offsets or without.
    lines = sum(map(len, found.values()))
    assert dedupe_deliveries(placed.unionAll(placed)).count() == lines
    assert dedupe_deliveries(read_lines(spark, f"{workdir}/in/lines.jsonl")).count() == 60


def test_rejected_lines_with_their_messages(spark):
    good = '{"id": "XAW00123456", "year": 2000, "month": 3, "day": 1, "value": 1.5}'
    bad, failed = good.replace('"month": 3, "day": 1', '"month": 13, "day": "x"'), good.replace('"day": 1', '"day": 3000000000')
    entries = {r["value"].split("\n")[0]: r["value"].split("\n")[1:] for r in rejected_entries(check(spark, [good, bad, failed, "no json"])).collect()}
    assert set(entries) == {bad, failed, "no json"} and entries["no json"] == []
    assert len(entries[bad]) == 2 and all(message.startswith('{"level":"error"') for message in entries[bad])
    assert len(entries[failed]) == 1 and entries[failed][0] != "NOTHING"
