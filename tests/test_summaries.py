"""Reading summaries against brute-force computations over the model's valid records."""

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedvet.operators.clipping import sigma_clip
from feedvet.plans import summaries
from tests import brute_force as bf
from tests.conftest import tables

FOLDER = tables("sf0.001")


@pytest.fixture(scope="module")
def valid(spark):
    body = spark.read.parquet(f"{FOLDER}/schema_docs.parquet").where("doc_id = 101").first()["body"]
    schema = json.loads(body)
    out = []
    for r in spark.read.parquet(f"{FOLDER}/reading_lines.parquet").collect():
        status, _, rec, _ = bf.status_of(r["line"], schema)
        if status == "valid":
            rec = dict(rec, value=bf.float32(rec["value"]), source_file=r["source_file"],
                       byte_offset=r["byte_offset"], received_at=r["received_at"])
            out.append(rec)
    return out


def _real(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_yearly_totals(spark, valid):
    exp = defaultdict(lambda: [0, 0.0])
    for r in valid:
        exp[r["year"]][0] += 1
        exp[r["year"]][1] += r["value"]
    got = {r["year"]: (r["rows"], r["value_sum"]) for r in summaries.yearly_valid_totals(spark, FOLDER).collect()}
    assert set(got) == set(exp)
    for y, (n, s) in exp.items():
        assert got[y][0] == n and got[y][1] == pytest.approx(s, abs=1e-6)


def test_daily_means(spark, valid):
    groups = defaultdict(list)
    for r in valid:
        groups[(r["id"], r["year"], r["month"], r["day"])].append(r["value"])
    got = {(r["id"], r["year"], r["month"], r["day"]): r for r in summaries.daily_mean_per_station_date(spark, FOLDER).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["readings"] == len(vals)
        assert got[k]["mean_value"] == pytest.approx(float(np.mean(vals)), abs=1e-9)
        assert got[k]["min_value"] == min(vals) and got[k]["max_value"] == max(vals)


def test_coverage_and_lateness(spark, valid):
    days = defaultdict(set)
    late = Counter()
    for r in valid:
        d = _real(r["year"], r["month"], r["day"])
        if d:
            days[(r["id"], r["year"])].add(d)
            late[(r["received_at"].date() - d).days] += 1
    cov = {(r["id"], r["year"]): r for r in summaries.station_year_coverage(spark, FOLDER).collect()}
    assert set(cov) == set(days)
    for k, s in days.items():
        n_days = 366 if _real(k[1], 2, 29) else 365
        assert cov[k]["days_reported"] == len(s) and cov[k]["days_in_year"] == n_days
    prof = {r["lateness_days"]: r["lines"] for r in summaries.late_arrival_profile(spark, FOLDER).collect()}
    assert prof == dict(late)


def test_top_stations(spark, valid):
    counts = Counter(r["id"] for r in valid)
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r["rank"], r["id"], r["lines"]) for r in summaries.top_stations_by_lines(spark, FOLDER).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(exp)]


def test_corrections(spark, valid):
    key = lambda r: (r["id"], r["year"], r["month"], r["day"])
    base = defaultdict(list)
    for r in valid:
        if not r["source_file"].startswith("corrections/"):
            base[key(r)].append(r)
    exp = Counter()
    for r in valid:
        if r["source_file"].startswith("corrections/"):
            prev = [p for p in base[key(r)] if p["received_at"] < r["received_at"]]
            old = max(prev, key=lambda p: (p["received_at"], p["source_file"], p["byte_offset"]))["value"] if prev else None
            exp[(r["source_file"], r["byte_offset"], r["value"], old)] += 1
    got = Counter((r["source_file"], r["byte_offset"], r["new_value"], r["old_value"])
                  for r in summaries.corrected_readings(spark, FOLDER).collect())
    assert got == exp


def _clip(values, k=3.0):
    kept = np.array(values, dtype=float)
    while True:
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            return len(kept), m, s
        kept = kept[keep]


def test_sigma_clip_with_a_hot_group(spark):
    # Made-up values: one group holds most rows and has outliers that need several rounds.
    rng = np.random.default_rng(7)
    rows = [("HOT", 1, float(v)) for v in np.round(rng.normal(10, 2, 3000), 1)]
    rows += [("HOT", 1, v) for v in (60.0, 45.0, 35.0, 31.0, 28.0)]
    rows += [("COLD", 2, v) for v in (1.0, 1.0, 1.0, 1.0)]
    rows += [("ONE", 3, 5.0)]
    df = spark.createDataFrame(rows, "id string, month int, value double")
    got = {(r["id"], r["month"]): r for r in sigma_clip(df, ["id", "month"], "value").collect()}
    for key in {(i, m) for i, m, _ in rows}:
        vals = [v for i, m, v in rows if (i, m) == key]
        kept, mean, std = _clip(vals)
        assert got[key]["kept"] == kept and got[key]["removed"] == len(vals) - kept
        assert got[key]["mean_value"] == pytest.approx(mean, rel=1e-9, abs=1e-9)
        assert got[key]["std_value"] == pytest.approx(std, rel=1e-7, abs=1e-9)


def test_approximate_answers_within_bounds(spark, valid):
    exact = defaultdict(set)
    for r in valid:
        exact[r["year"]].add(r["id"])
    for r in summaries.approx_distinct_stations_per_year(spark, FOLDER).collect():
        assert abs(r["stations"] - len(exact[r["year"]])) <= 0.05 * len(exact[r["year"]])
    by_month = defaultdict(list)
    for r in valid:
        by_month[r["month"]].append(r["value"])
    for r in summaries.approx_value_quantiles_by_month(spark, FOLDER).collect():
        vals = sorted(by_month[r["month"]])
        n = len(vals)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r["month"], col)
