"""Columns and values of the feed reports and loads, against the plain-Python model of the rules."""

import datetime as dt
import json
from collections import Counter
from types import SimpleNamespace

import pytest

from feedvet.plans import loads, reports, summaries
from tests import brute_force as bf
from tests.conftest import tables

FOLDER = tables("odd")
FIELDS = ("id", "year", "month", "day", "value")
STATUSES = ("malformed", "invalid", "failed", "valid")


@pytest.fixture(scope="module")
def contracts(spark):
    rows = spark.read.parquet(f"{FOLDER}/schema_docs.parquet").where("kind = 'json_schema'").collect()
    return {r["doc_id"]: json.loads(r["body"]) for r in rows}


@pytest.fixture(scope="module")
def lines(spark, contracts):
    """Every line of the feed with what the model says of it."""
    out = []
    for r in spark.read.parquet(f"{FOLDER}/reading_lines.parquet").collect():
        ok, doc = bf.parse(r["line"])
        status, violations, record, field = bf.status_of(r["line"], contracts[101])
        members = doc if isinstance(doc, dict) else {}
        out.append(SimpleNamespace(
            key=(r["source_file"], r["byte_offset"]), received=r["received_at"], line=r["line"], ok=ok, doc=doc, members=members,
            status=status, violations=violations, field=field,
            record=record and (record["id"], record["year"], record["month"], record["day"], bf.float32(record["value"])),
        ))
    return out


def _at(line, pointer):
    return line.members[pointer[1:]] if pointer else line.doc


def _of(lines, *keywords):
    return [(x, k, p) for x in lines for k, p in x.violations if not keywords or k in keywords]


def _by_status(lines, key):
    counts = {}
    for x in lines:
        counts.setdefault(key(x), Counter())[x.status] += 1
    return [(*k, sum(c.values()), *(c[s] for s in STATUSES)) for k, c in counts.items()]


def _year(x):
    year = x.members.get("year")
    return (year if bf.json_type(year) == "integer" and -(2**31) <= year < 2**31 else None,)


def _station(x):
    return (x.members["id"] if isinstance(x.members.get("id"), str) else None,)


def _range(lines, contract):
    for x, keyword, pointer in _of(lines, "minimum", "maximum"):
        yield (*x.key, pointer, keyword, float(contract["properties"][pointer[1:]][keyword]), float(_at(x, pointer)))


def _expected_type(contract, pointer):
    return contract["properties"][pointer[1:]]["type"] if pointer else contract["type"]


def _categories(lines):
    counts = Counter(bf.category(k) for _, k, _ in _of(lines))
    return [(c, counts[c]) for c in ("TYPE_ERROR", "FIELD_MISSING", "VALUE_ERROR", "OTHER_VALIDATION")]


def _rows_of(counts):
    return [(*k, n) for k, n in counts.items()]


def _plain(row):
    """The row as a value to count; lists become tuples, and -0.0 equals 0.0 as numbers do."""
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


CASES = {
    reports.validate_records: lambda ls, c: [(*x.key, x.status, len(x.violations)) for x in ls],
    reports.line_violations: lambda ls, c: [(*x.key, k, p, bf.category(k)) for x, k, p in _of(ls)],
    reports.violations_by_category: lambda ls, c: _categories(ls),
    reports.violations_by_field: lambda ls, c: _rows_of(Counter((p, bf.category(k)) for _, k, p in _of(ls))),
    reports.type_violations: lambda ls, c: [
        (*x.key, p, _expected_type(c[101], p), bf.json_type(_at(x, p))) for x, _, p in _of(ls, "type")
    ],
    reports.pattern_violations: lambda ls, c: [(*x.key, x.doc["id"]) for x, _, _ in _of(ls, "pattern")],
    reports.range_violations: lambda ls, c: list(_range(ls, c[101])),
    reports.extended_keyword_violations: lambda ls, c: [
        (*x.key, p, k) for x in ls if x.ok for k, p in bf.check(c[104], x.doc) if k in ("enum", "multipleOf", "minLength")
    ],
    reports.quality_by_source_file: lambda ls, c: _by_status(ls, lambda x: (x.key[0], x.received)),
    reports.quality_by_year: lambda ls, c: _by_status(ls, _year),
    reports.quality_by_station: lambda ls, c: _by_status(ls, _station),
    reports.quality_by_received_day: lambda ls, c: _by_status(ls, lambda x: (x.received.date(),)),
    reports.schema_drift_keys: lambda ls, c: _rows_of(Counter((k,) for x in ls for k in x.members if k not in FIELDS)),
    reports.field_type_profile: lambda ls, c: _rows_of(
        Counter((k, bf.json_type(x.members[k])) for x in ls for k in FIELDS if k in x.members)
    ),
    reports.contract_version_diff: lambda ls, c: _rows_of(Counter((x.status, bf.status_of(x.line, c[102])[0]) for x in ls)),
    loads.malformed_lines_channel: lambda ls, c: [(*x.key, x.line) for x in ls if x.status == "malformed"],
    loads.ingest_strict_contract: lambda ls, c: [x.record for x in ls if bf.status_of(x.line, c[102])[0] == "valid"],
    loads.write_text_output: lambda ls, c: [x.record for x in ls if x.record],
    loads.quarantine_rejects: lambda ls, c: [
        (*x.key, x.line, x.status, sorted(k for k, _ in x.violations), x.received) for x in ls if x.status != "valid"
    ],
    loads.write_all_channels: lambda ls, c: [
        (name, n) for name, n in (
            ("partitions", sum(x.status == "valid" for x in ls)), ("validation", len(_of(ls))),
            ("parsing", sum(x.status == "malformed" for x in ls)), ("framework", sum(x.status == "failed" for x in ls)),
        ) if n
    ],
    summaries.clean_records_with_lineage: lambda ls, c: [(*x.record, *x.key) for x in ls if x.record],
    summaries.conform_with_defaults: lambda ls, c: [(*x.record, "station-feed", 0) for x in ls if x.record],
    summaries.ingest_deduplicated_lines: lambda ls, c: list({x.key: x.record for x in ls if x.record}.values()),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_equals_model(spark, lines, contracts, job):
    got = Counter(map(_plain, job(spark, FOLDER).collect()))
    expected = Counter(map(_plain, CASES[job](lines, contracts)))
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])


def test_violation_log_holds_whole_lines(spark, lines):
    got = Counter((r["raw"], r["keyword"], r["instance_pointer"]) for r in loads.violation_log(spark, FOLDER).collect())
    assert got == Counter((x.line, k, p) for x, k, p in _of(lines))


def test_conversion_failures_name_the_field(spark, lines):
    rows = loads.conversion_failures_channel(spark, FOLDER).collect()
    assert Counter((r["source_file"], r["byte_offset"], r["line"], r["field"]) for r in rows) == Counter(
        (*x.key, x.line, x.field) for x in lines if x.status == "failed"
    )
    assert all(r["reason"] for r in rows)


def test_invalid_dates_are_no_days_of_the_calendar(spark, lines):
    def real(year, month, day):
        try:
            return dt.date(year, month, day)
        except ValueError:
            return None

    got = Counter(tuple(r) for r in summaries.calendar_invalid_dates(spark, FOLDER).collect())
    assert got == Counter((*x.key, *x.record[:4]) for x in lines if x.record and not real(*x.record[1:4]))
