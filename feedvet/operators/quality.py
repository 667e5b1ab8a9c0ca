"""Line status, violation rows and data-quality counters.

Every line gets exactly one status: ``malformed`` (not JSON), ``invalid`` (breaks its
contract), ``failed`` (passes but cannot be converted) or ``valid``.  Counters are global
aggregates over the checked lines: partial sums per task, one small final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.operators.checks import CATEGORIES, Contract, classify, validate, with_members
from feedvet.operators.parse import expose_members, parse_lines
from feedvet.operators.records import extract_typed, record_paths
from feedvet.sources.documents import OutputRecord

STATUSES = ("valid", "malformed", "invalid", "failed")
# The six run counters in their reporting order.
COUNTERS = ("TOTAL_PROCESSED", "FAILED_PARSING", "TYPE_ERROR", "FIELD_MISSING", "VALUE_ERROR", "OTHER_VALIDATION")


def status_column(doc: Column, invalid: Column, failure_field: Column) -> Column:
    return (
        F.when(doc.isNull(), F.lit("malformed"))
        .when(invalid, F.lit("invalid"))
        .when(failure_field.isNotNull(), F.lit("failed"))
        .otherwise(F.lit("valid"))
    )


def check_lines(
    lines: DataFrame,
    contract: Contract | dict | str,
    record: OutputRecord,
    line_fields,
    deep: bool = False,
    line_col: str = "line",
) -> DataFrame:
    """Parse, validate and convert every line in one narrow pass.

    Adds ``doc``, the violation columns of :func:`validate`, ``record``, ``failure_field``,
    ``failure_reason`` and ``status``.  Nothing is shuffled; unused columns are pruned.
    """
    compiled = contract if isinstance(contract, Contract) else Contract(contract, deep=deep)
    parsed = parse_lines(lines, line_col)
    paths = record_paths(record, line_fields)
    if compiled.nested:
        parsed, members = expose_members(parsed, paths, "doc", prefix="_r", line=line_col)
    else:
        parsed, members = with_members(parsed, compiled, "doc", None, extra=paths, line=line_col)
    checked = validate(parsed, compiled, members=members, line=line_col)
    typed = extract_typed(checked, record, line_fields, members=members)
    return typed.withColumn(
        "status", status_column(F.col("doc"), F.col("invalid"), F.col("failure_field"))
    )


def split_by_status(checked: DataFrame) -> dict[str, DataFrame]:
    """One frame per status; each line goes exactly one way."""
    return {s: checked.where(F.col("status") == s) for s in STATUSES}


def _status_counts_row(checked: DataFrame) -> DataFrame:
    return checked.agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])


def status_counts(checked: DataFrame) -> DataFrame:
    """Four rows (status, lines), zero when a status has no line."""
    row = _status_counts_row(checked)
    pairs = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    return row.select(F.expr(f"stack({len(STATUSES)}, {pairs}) as (status, lines)"))


def run_counters(checked: DataFrame) -> DataFrame:
    """One row: the six run counters plus valid, invalid and failed line counts.

    The four error counters count violations, not lines; the total counts every line,
    malformed ones included.
    """
    return checked.agg(
        F.count(F.lit(1)).alias("total_processed"),
        F.count_if(F.col("status") == "malformed").alias("failed_parsing"),
        F.coalesce(F.sum("type_error"), F.lit(0)).cast("bigint").alias("type_error"),
        F.coalesce(F.sum("field_missing"), F.lit(0)).cast("bigint").alias("field_missing"),
        F.coalesce(F.sum("value_error"), F.lit(0)).cast("bigint").alias("value_error"),
        F.coalesce(F.sum("other_validation"), F.lit(0)).cast("bigint").alias("other_validation"),
        F.count_if(F.col("status") == "valid").alias("valid_rows"),
        F.count_if(F.col("status") == "invalid").alias("invalid_rows"),
        F.count_if(F.col("status") == "failed").alias("failed_rows"),
    )


def quality_summary(checked: DataFrame) -> DataFrame:
    """The six counters as rows (position, counter, count) in their fixed order."""
    row = run_counters(checked)
    cols = ["total_processed", "failed_parsing", "type_error", "field_missing", "value_error", "other_validation"]
    pairs = ", ".join(f"{i + 1}, '{name}', `{col}`" for i, (name, col) in enumerate(zip(COUNTERS, cols)))
    return row.select(F.expr(f"stack(6, {pairs}) as (position, counter, count)")).select(
        F.col("position").cast("int"), "counter", F.col("count").cast("bigint")
    )


def violations_by_category(checked: DataFrame) -> DataFrame:
    """Four rows (category, violations), zero when a category has none."""
    cols = ["type_error", "field_missing", "value_error", "other_validation"]
    row = checked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    pairs = ", ".join(f"'{cat}', `{c}`" for cat, c in zip(CATEGORIES, cols))
    return row.select(F.expr(f"stack(4, {pairs}) as (category, violations)"))


def explode_violations(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per violation, with the line's ``keep`` columns and the violation's fields."""
    keep = keep if keep is not None else [c for c in ("source_file", "byte_offset", "line") if c in checked.columns]
    return checked.where(F.col("violation_count") > 0).select(*keep, F.inline("violations"))


def classify_violations(violations: DataFrame, keyword: str = "keyword") -> DataFrame:
    """Add ``category``: TYPE_ERROR, FIELD_MISSING, VALUE_ERROR or OTHER_VALIDATION."""
    return violations.withColumn("category", classify(F.col(keyword)))


def violations_by_field(checked: DataFrame) -> DataFrame:
    """Violations counted per instance pointer and category (root pointer is empty)."""
    return (
        explode_violations(checked, keep=[])
        .groupBy("pointer", "category")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def status_breakdown(checked: DataFrame, *keys: Column | str) -> DataFrame:
    """Lines per key with one count per status; the status counts sum to ``lines``."""
    return checked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("malformed", "invalid", "failed", "valid")],
    )
