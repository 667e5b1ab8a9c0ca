"""Jobs over the station reports and over rejected lines, against plain models, on the smallest tables."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from feedvet.operators.keywords import document_keywords
from feedvet.plans import loads, replay, reports
from tests import test_nested_contracts as model
from tests.brute_force import convert, float32, parse, status_of
from tests.conftest import tables
from tests.helpers import RECORD, STANDARD, STATION_FIELDS, line_frame

FOLDER = tables("sf0.001")


@pytest.fixture(scope="module")
def contracts(spark):
    rows = [*spark.read.parquet(f"{FOLDER}/submitted_contracts.parquet").collect(), *spark.read.parquet(f"{FOLDER}/schema_docs.parquet").collect()]
    return {r["doc_id"]: r["body"] for r in rows}


@pytest.fixture(scope="module")
def delivered(spark, contracts):
    """Each report line with its parsed value and what it breaks."""
    contract = json.loads(contracts[301], parse_float=Decimal)
    before, model.CONTRACT = model.CONTRACT, contract
    out = []
    for r in spark.read.parquet(f"{FOLDER}/report_lines.parquet").collect():
        ok, value = parse(r["line"])
        out.append((r["source_file"], r["byte_offset"], ok, value, set(model.plain(contract, value)) if ok else set()))
    model.CONTRACT = before
    return out


def test_violations_inside_reports(spark, delivered):
    got = Counter(map(tuple, reports.nested_contract_violations(spark, FOLDER).collect()))
    assert got == Counter((file, at, pointer, keyword) for file, at, _, _, broken in delivered for pointer, keyword in broken)
    assert len({keyword for *_, keyword in got}) > 5


def test_reports_are_loaded(spark, delivered):
    got = Counter(map(tuple, loads.ingest_nested_reports(spark, FOLDER).collect()))
    records = [convert(value)[0] for *_, ok, value, broken in delivered if ok and not broken]
    assert got == Counter((r["id"], r["year"], r["month"], r["day"], float32(r["value"])) for r in records if r)


def test_rejects_are_loaded_by_a_later_run(spark, contracts):
    strict, standard = (json.loads(contracts[i], parse_float=Decimal) for i in (102, 101))
    want = Counter()
    for r in spark.read.parquet(f"{FOLDER}/reading_lines.parquet").collect():
        for run, contract in ((1, strict), (2, standard)):
            status, _, record, _ = status_of(r["line"], contract)
            if status == "valid":
                want[(record["id"], record["year"], record["month"], record["day"], float32(record["value"]), run)] += 1
                break
    assert Counter(map(tuple, loads.replay_rejects(spark, FOLDER).collect())) == want
    assert {run for *_, run in want} == {1, 2}


def test_replays_can_be_repeated(spark, workdir):
    good = '{"id": "XAW00123456", "year": 2025, "month": 3, "day": %d, "value": 1}'
    lines = line_frame(spark, [good % 1, good % 1, good % 40, "broken"])
    strict = {**STANDARD, "properties": {**STANDARD["properties"], "day": {"type": "integer", "maximum": 31}}}
    root = f"{workdir}/loads"
    assert replay.load(lines, root, strict, RECORD, STATION_FIELDS) == {"valid": 2, "malformed": 1, "invalid": 1, "failed": 0}
    # A replay that stopped: its rows are there, but it never finished.
    rows = spark.read.parquet(f"{root}/run=1")
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("outcome", "year").parquet(f"{root}/run=2")
    assert replay.loaded(spark, root, RECORD).count() == 2
    assert [tuple(r) for r in replay.quarantined(spark, root, RECORD).orderBy("byte_offset").select("byte_offset", "status", "keywords").collect()] == [
        (200, "invalid", ["maximum"]), (300, "malformed", [])
    ]
    for added in (1, 0, 0):
        assert replay.replay(spark, root, STANDARD, RECORD, STATION_FIELDS) == {"valid": added, "malformed": 1, "invalid": 0, "failed": 0}
        assert sorted((r["day"], r["run"]) for r in replay.loaded(spark, root, RECORD).collect()) == [(1, 1), (1, 1), (40, 2)]
    assert [r["line"] for r in replay.quarantined(spark, root, RECORD).collect()] == ["broken"]


def test_keywords_of_contracts(spark, contracts):
    got = {(r["doc_id"], r["keyword"]): (r["uses"], r["supported"]) for r in reports.contract_keyword_coverage(spark, FOLDER).collect()}
    want = {
        (302, "format"): (2, False), (303, "required"): (1, False), (303, "divisibleBy"): (1, False), (304, "exclusiveMinimum"): (1, False),
        (304, "if"): (1, False), (305, "$ref"): (2, False), (306, "$ref"): (1, False), (306, "type"): (3, True), (309, "requird"): (1, False),
        (310, None): (0, False), (311, None): (0, False), (313, "$ref"): (1, True), (313, "format"): (1, False), (101, "type"): (6, True),
    }
    assert {key: got.get(key) for key in want} == want
    assert not {i for i, _ in got} & {103, 312}  # empty contracts
    assert all(s for (i, _), (_, s) in got.items() if i in (301, 307, 308, 314, 315, 316))


def test_misplaced_values_are_unsupported():
    body = '{"properties": {"a": {"minLength": true}, "b": true}, "items": [{"$ref": "#/items/1"}, {"type": "null"}], "enum": [{"const": 1}]}'
    assert document_keywords(body) == [("$ref", 1, True), ("enum", 1, True), ("items", 1, True), ("minLength", 1, False), ("properties", 1, False), ("type", 1, True)]
