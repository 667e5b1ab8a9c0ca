"""Every line's status, violations and record against a plain-Python model of the rules."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedvet.plans import feed, reports
from tests import brute_force as bf
from tests.conftest import tables

SCALES = ["sf0.001", "odd"]


def _contract(spark, folder, doc_id):
    body = spark.read.parquet(f"{folder}/schema_docs.parquet").where(F.col("doc_id") == doc_id).first()["body"]
    return json.loads(body)


def _spark_rows(spark, folder, contract_id, deep=False):
    checked = feed.checked(spark, folder, contract_id=contract_id, deep=deep)
    rows = checked.select(
        "source_file", "byte_offset", "line", "status",
        F.transform("violations", lambda v: F.concat(v["keyword"], F.lit("@"), v["pointer"])).alias("v"),
        "record.*",
    ).collect()
    return sorted(rows, key=lambda r: (r["source_file"], r["byte_offset"], r["line"]))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("contract_id,deep", [(101, False), (101, True), (102, False), (104, False), (103, False)])
def test_lines_match_model(spark, scale, contract_id, deep):
    folder = tables(scale)
    schema = _contract(spark, folder, contract_id)
    mismatches = []
    for r in _spark_rows(spark, folder, contract_id, deep):
        status, violations, record, _ = bf.status_of(r["line"], schema, deep)
        expected = sorted(f"{k}@{p}" for k, p in violations)
        ok = status == r["status"] and expected == sorted(r["v"])
        if ok and status == "valid":
            ok = (record["id"], record["year"], record["month"], record["day"]) == (r["id"], r["year"], r["month"], r["day"])
            ok = ok and bf.float32(record["value"]) == r["value"]
        if not ok:
            mismatches.append((r["line"][:120], status, expected, r["status"], r["v"]))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("scale", SCALES)
def test_quality_summary_matches_model(spark, scale):
    folder = tables(scale)
    schema = _contract(spark, folder, 101)
    lines = [r["line"] for r in spark.read.parquet(f"{folder}/reading_lines.parquet").select("line").collect()]
    counts = Counter()
    for line in lines:
        status, violations, _, _ = bf.status_of(line, schema)
        counts["TOTAL_PROCESSED"] += 1
        counts["FAILED_PARSING"] += status == "malformed"
        for k, _ in violations:
            counts[bf.category(k)] += 1
    got = {r["counter"]: r["count"] for r in reports.quality_summary(spark, folder).collect()}
    for name in ("TOTAL_PROCESSED", "FAILED_PARSING", "TYPE_ERROR", "FIELD_MISSING", "VALUE_ERROR", "OTHER_VALIDATION"):
        assert got[name] == counts[name], name
    positions = [r["position"] for r in reports.quality_summary(spark, folder).orderBy("position").collect()]
    assert positions == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("scale", SCALES)
def test_status_counts_sum_to_lines(spark, scale):
    folder = tables(scale)
    got = {r["status"]: r["lines"] for r in reports.status_counts(spark, folder).collect()}
    total = spark.read.parquet(f"{folder}/reading_lines.parquet").count()
    assert set(got) == {"valid", "malformed", "invalid", "failed"}
    assert sum(got.values()) == total


@pytest.mark.parametrize("scale", SCALES)
def test_validate_per_contract_matches_single_runs(spark, scale):
    folder = tables(scale)
    per_doc = {r["doc_id"]: r.asDict() for r in reports.validate_per_contract(spark, folder).collect()}
    assert set(per_doc) == {101, 102, 103, 104}
    for doc_id, row in per_doc.items():
        from feedvet.operators.quality import run_counters

        single = run_counters(feed.checked(spark, folder, contract_id=doc_id)).collect()[0].asDict()
        assert {k: row[k] for k in single} == single, doc_id


def test_missing_fields_and_types(spark):
    folder = tables("odd")
    schema = _contract(spark, folder, 101)
    lines = spark.read.parquet(f"{folder}/reading_lines.parquet").collect()
    expected = Counter()
    for r in lines:
        ok, doc = bf.parse(r["line"])
        if ok and isinstance(doc, dict):
            missing = sorted(k for k in schema["required"] if k not in doc)
            if missing:
                expected[(r["source_file"], r["byte_offset"], tuple(missing))] += 1
    got = Counter(
        (r["source_file"], r["byte_offset"], tuple(r["missing"]))
        for r in reports.missing_field_violations(spark, folder).collect()
    )
    assert got == expected
