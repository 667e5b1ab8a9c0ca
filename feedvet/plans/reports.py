"""Feed-quality reports: line status, violations by kind and field, per-file/year/station views.

Each job takes a Spark session and a folder of tables and returns a DataFrame.  All of them
start from the same one-pass check of every feed line (see :func:`feed.checked`).
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedvet.functions.json import json_type, member, object_keys
from feedvet.functions.text import is_blank
from feedvet.operators import keywords, quality
from feedvet.operators.checks import Contract, materialize, validate, with_members
from feedvet.operators.parse import parse_lines
from feedvet.operators.quality import explode_violations, status_column
from feedvet.operators.reconcile import audit_partitions, compare_station_days
from feedvet.operators.records import extract_typed, record_paths
from feedvet.plans import feed
from feedvet.plans.feed import STATION_FIELDS
from feedvet.sources.documents import KIND_CONTRACT
from feedvet.sources.lines import table_path

# Python functions of this module run on executors; ship them with the job instead of
# requiring the package to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(keywords)

KEY_COLS = ("source_file", "byte_offset")

# Reference SQL (DuckDB) over the line table: the per-file text inventory.
FILE_INVENTORY_SQL = """
SELECT source_file,
       max(received_at) AS received_at,
       count(*) AS lines,
       count(*) FILTER (WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '') AS blank_lines,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes,
       max(byte_offset) AS max_offset
FROM reading_lines
GROUP BY source_file
"""

# Reference SQL (DuckDB): files with a line delivered more than once.
REDELIVERED_FILES_SQL = """
WITH per_line AS (
  SELECT source_file, byte_offset, count(*) AS n FROM reading_lines GROUP BY source_file, byte_offset
)
SELECT source_file, count(*) AS lines, max(n) AS copies, CAST(sum(n) AS BIGINT) AS rows
FROM per_line
GROUP BY source_file
HAVING max(n) > 1
"""


def validate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every line's status under the standard contract and its number of violations."""
    return feed.checked(spark, tables).select(
        "source_file", "byte_offset", "status", F.col("violation_count").alias("violations")
    )


def status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per status (valid, malformed, invalid, failed), zero when none."""
    return quality.status_counts(feed.checked(spark, tables))


def quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The six run counters in their fixed order."""
    return quality.quality_summary(feed.checked(spark, tables))


def violations_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Violations per error category, zero when none."""
    return quality.violations_by_category(feed.checked(spark, tables))


def violations_by_field(spark: SparkSession, tables: str) -> DataFrame:
    """Violations per instance pointer and category."""
    return quality.violations_by_field(feed.checked(spark, tables))


def line_violations(spark: SparkSession, tables: str) -> DataFrame:
    """One row per violation of every invalid line."""
    return explode_violations(feed.checked(spark, tables), keep=list(KEY_COLS)).select(
        *KEY_COLS, "keyword", "pointer", "category"
    )


def deep_validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Violation counts when field checks continue past missing keys (deep mode)."""
    checked = feed.checked(spark, tables, deep=True)
    return checked.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("type_error", "field_missing", "value_error", "other_validation")],
        F.count_if(F.col("violation_count") > 0).alias("invalid_rows"),
    )


def _violations_of(spark: SparkSession, tables: str, keywords, contract_id: int = feed.STANDARD_CONTRACT) -> DataFrame:
    checked = feed.checked(spark, tables, contract_id=contract_id)
    rows = explode_violations(checked, keep=list(KEY_COLS))
    return rows.where(F.col("keyword").isin(*keywords))


def type_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Values of the wrong JSON type (pointer, expected type, found type), no coercion."""
    return _violations_of(spark, tables, ["type"]).select(*KEY_COLS, "pointer", "expected", "found")


def pattern_violations(spark: SparkSession, tables: str) -> DataFrame:
    """String ids in which the id pattern occurs nowhere, as given."""
    return _violations_of(spark, tables, ["pattern"]).where(F.col("pointer") == "/id").select(
        *KEY_COLS, F.col("found").alias("id")
    )


def range_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers outside their inclusive bounds, with bound and value as doubles."""
    return _violations_of(spark, tables, ["minimum", "maximum"]).select(
        *KEY_COLS, "pointer", "keyword", "bound", F.col("value").alias("found")
    )


def extended_keyword_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of the flags contract's extra keywords: enum, multipleOf, minLength."""
    return _violations_of(
        spark, tables, ["enum", "multipleOf", "minLength"], contract_id=feed.FLAGS_CONTRACT
    ).select(*KEY_COLS, "pointer", "keyword")


def missing_field_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Object lines lacking required keys, naming the absent keys in ascending order."""
    required = sorted(feed.contract(spark, tables).get("required", []))
    parsed = parse_lines(feed.feed_lines(spark, tables))
    doc = F.col("doc")
    missing = F.array_compact(F.array(*[F.when(member(doc, (k,)).isNull(), F.lit(k)) for k in required]))
    return (
        parsed.where(doc.isNotNull())
        .withColumn("_root", json_type(doc))
        .where(F.col("_root") == "object")
        .select(*KEY_COLS, F.array_sort(missing).alias("missing"))
        .where(F.size("missing") > 0)
    )


def malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line that is not JSON, verbatim, with its file and offset."""
    parsed = parse_lines(feed.feed_lines(spark, tables))
    return parsed.where(F.col("doc").isNull()).select(*KEY_COLS, "line")


def conversion_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that pass the contract but cannot be converted: first failing field and reason."""
    checked = feed.checked(spark, tables)
    return checked.where(F.col("status") == "failed").select(
        *KEY_COLS, "line", F.col("failure_field").alias("field"), F.col("failure_reason").alias("reason")
    )


def quality_by_source_file(spark: SparkSession, tables: str) -> DataFrame:
    """Lines by status per delivered file, with the file's arrival time."""
    checked = feed.checked(spark, tables)
    counts = checked.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("malformed", "invalid", "failed", "valid")],
    )
    return counts


def quality_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Lines by status per reading year (NULL when the line has no 32-bit integer year)."""
    checked = feed.checked(spark, tables)
    return quality.status_breakdown(checked, F.col("record.year").alias("year"))


def quality_by_station(spark: SparkSession, tables: str) -> DataFrame:
    """Lines by status per station id as given (NULL when the id is not a JSON string)."""
    checked = feed.checked(spark, tables)
    return quality.status_breakdown(checked, F.col("record.id").alias("id"))


def quality_by_received_day(spark: SparkSession, tables: str) -> DataFrame:
    """Lines by status per arrival date."""
    checked = feed.checked(spark, tables)
    return quality.status_breakdown(checked, F.to_date("received_at").alias("received_date"))


def feed_file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: lines, blank lines, bytes (line ends included) and largest offset."""
    lines = feed.feed_lines(spark, tables)
    return lines.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(F.col("line"))).alias("blank_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.max("byte_offset").alias("max_offset"),
    )


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose lines occur more than once: distinct offsets, largest copy count, rows."""
    lines = feed.feed_lines(spark, tables)
    per_line = lines.groupBy("source_file", "byte_offset").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("n").alias("copies"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("copies") > 1)
    )


def schema_drift_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level keys beyond the contract's five, and how many lines carry each."""
    parsed = parse_lines(feed.feed_lines(spark, tables))
    known = F.array(*[F.lit(k) for k in STATION_FIELDS])
    extra = F.array_except(object_keys(F.col("doc")), known)
    return (
        parsed.where(F.col("doc").isNotNull())
        .select(F.explode(extra).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def field_type_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Which JSON types each contract field carries, counted over object lines."""
    parsed = parse_lines(feed.feed_lines(spark, tables))
    doc = F.col("doc")
    pairs = F.array(*[
        F.struct(F.lit(k).alias("field"), json_type(member(doc, (k,))).alias("json_type")) for k in STATION_FIELDS
    ])
    return (
        parsed.where(doc.isNotNull())
        .withColumn("_root", json_type(doc))
        .where(F.col("_root") == "object")
        .select(F.inline(pairs))
        .where(F.col("json_type").isNotNull())
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _statuses(spark: SparkSession, tables: str, contract_ids: list[int]) -> DataFrame:
    """One parse, then the status and counters of every line under each contract."""
    rec = feed.record(spark, tables)
    compiled = {cid: Contract(feed.contract(spark, tables, cid)) for cid in contract_ids}
    parsed = parse_lines(feed.feed_lines(spark, tables))
    paths = [p for c in compiled.values() for p in c.paths()] + record_paths(rec, STATION_FIELDS)
    parsed, members = with_members(parsed, next(iter(compiled.values())), "doc", None, extra=paths, line="line")
    typed = extract_typed(parsed, rec, STATION_FIELDS, members=members)
    out = typed
    for cid, contract in compiled.items():
        out, rules = materialize(out, contract, contract.rules(members), f"{members.prefix}c{cid}_")
        invalid = F.expr(" OR ".join(r.broken for r in rules) or "false")
        out = out.withColumn(f"status_{cid}", status_column(F.col("doc"), invalid, F.col("failure_field")))
        counts = []
        for cat, col in (("TYPE_ERROR", "type_error"), ("FIELD_MISSING", "field_missing"),
                         ("VALUE_ERROR", "value_error"), ("OTHER_VALIDATION", "other_validation")):
            terms = [f"CAST({r.broken} AS INT)" for r in rules if r.category == cat]
            counts.append(f"CAST({' + '.join(terms) or '0'} AS BIGINT) AS {col}_{cid}")
        out = out.selectExpr("*", *counts)
    return out


def contract_version_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per pair of statuses under the standard and the strict contract."""
    out = _statuses(spark, tables, [feed.STANDARD_CONTRACT, feed.STRICT_CONTRACT])
    return out.groupBy(
        F.col(f"status_{feed.STANDARD_CONTRACT}").alias("status_101"),
        F.col(f"status_{feed.STRICT_CONTRACT}").alias("status_102"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def validate_per_contract(spark: SparkSession, tables: str) -> DataFrame:
    """The run counters of every contract in the schema document table, from one pass."""
    ids = [cid for cid, _ in feed_contract_ids(spark, tables)]
    out = _statuses(spark, tables, ids)
    aggs = []
    for cid in ids:
        st = F.col(f"status_{cid}")
        aggs += [
            F.count(F.lit(1)).alias(f"total_processed_{cid}"),
            F.count_if(st == "malformed").alias(f"failed_parsing_{cid}"),
            *[F.coalesce(F.sum(f"{c}_{cid}"), F.lit(0)).cast("bigint").alias(f"{c}_{cid}")
              for c in ("type_error", "field_missing", "value_error", "other_validation")],
            F.count_if(st == "valid").alias(f"valid_rows_{cid}"),
            F.count_if(st == "invalid").alias(f"invalid_rows_{cid}"),
            F.count_if(st == "failed").alias(f"failed_rows_{cid}"),
        ]
    row = out.agg(*aggs)
    cols = ("total_processed", "failed_parsing", "type_error", "field_missing", "value_error",
            "other_validation", "valid_rows", "invalid_rows", "failed_rows")
    per_doc = F.array(*[
        F.struct(F.lit(cid).cast("bigint").alias("doc_id"), *[F.col(f"{c}_{cid}").alias(c) for c in cols])
        for cid in ids
    ])
    return row.select(F.inline(per_doc))


def feed_contract_ids(spark: SparkSession, tables: str) -> list[tuple[int, str]]:
    """Ids and names of the validation contracts in the schema document table (a few rows)."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/{feed.DOCUMENTS}.parquet")
    rows = docs.where(F.col("kind") == "json_schema").select("doc_id", "name").orderBy("doc_id").collect()
    return [(int(r["doc_id"]), r["name"]) for r in rows]


@F.pandas_udf(T.StringType())
def _normalise_id(ids: pd.Series) -> pd.Series:
    """Unicode NFKC, trimmed and upper-cased (Spark has no NFKC normalisation of its own)."""
    return ids.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().upper())


def id_repair_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Ids rejected only by the id pattern that pass once normalised (NFKC, trimmed, upper case).

    Only the few lines whose single violation is the id pattern reach the Python helper,
    in Arrow batches.
    """
    contract = feed.contract(spark, tables)
    pattern = contract["properties"]["id"]["pattern"]
    checked = feed.checked(spark, tables)
    first = F.get(F.col("violations"), 0)
    only_pattern = checked.where(
        (F.col("status") == "invalid")
        & (F.col("violation_count") == 1)
        & (first["keyword"] == "pattern")
        & (first["pointer"] == "/id")
    ).select(*KEY_COLS, first["found"].alias("id"))
    repaired = only_pattern.withColumn("repaired_id", _normalise_id(F.col("id")))
    return repaired.where(F.col("repaired_id").rlike(pattern))


# Per year with data or a registration: whether it is registered, and its rows.
PARTITION_AUDIT_SQL = """
SELECT year, bool_or(registered) AS registered, CAST(sum(n) AS BIGINT) AS rows
FROM (
    SELECT year, false AS registered, 1 AS n FROM loaded_daily
    UNION ALL
    SELECT year, true, 0 FROM registered_years
)
GROUP BY year
"""


def partition_registry_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Years with data against years in the catalog, to find loaded years that queries silently miss."""
    return audit_partitions(feed.loaded(spark, tables), feed.registered(spark, tables))


def reconcile_table_with_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Per station-day, valid feed lines against loaded rows: never loaded, without a source, or disagreeing."""
    return compare_station_days(feed.valid_readings(feed.checked(spark, tables)), feed.loaded(spark, tables))


def nested_contract_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Every value inside a station report that breaks the reports' contract, with its place and the keyword."""
    checked = validate(parse_lines(feed.report_lines(spark, tables)), feed.report_contract(spark, tables))
    broken = F.array_distinct(F.transform("violations", lambda v: F.struct(v["pointer"].alias("pointer"), v["keyword"].alias("keyword"))))
    return checked.where("invalid").select(*KEY_COLS, F.inline(broken))


def contract_keyword_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """The keywords of every contract on file and whether runs support them; a run refuses a contract that has others."""
    known = spark.read.parquet(table_path(tables, feed.DOCUMENTS)).where(F.col("kind") == KIND_CONTRACT).select("doc_id", "body")
    submitted = spark.read.parquet(table_path(tables, feed.SUBMITTED)).select("doc_id", "body")
    listed = F.udf(keywords.document_keywords, "array<struct<keyword: string, uses: bigint, supported: boolean>>")
    return known.unionAll(submitted).select("doc_id", F.inline(listed("body")))
