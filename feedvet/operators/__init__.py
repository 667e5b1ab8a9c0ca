"""DataFrame-to-DataFrame operators of contract-driven ingestion."""

from feedvet.operators.checks import (
    CATEGORIES,
    Contract,
    Rule,
    category_of,
    check_constraints,
    check_pattern,
    check_range,
    check_required,
    check_type,
    classify,
    validate,
    violations_column,
)
from feedvet.operators.parse import parse_lines
from feedvet.operators.quality import (
    COUNTERS,
    STATUSES,
    check_lines,
    classify_violations,
    explode_violations,
    quality_summary,
    run_counters,
    split_by_status,
    status_breakdown,
    status_counts,
    violations_by_category,
    violations_by_field,
)
from feedvet.operators.records import capture_failures, conform, extract_typed

__all__ = [
    "CATEGORIES",
    "COUNTERS",
    "STATUSES",
    "Contract",
    "Rule",
    "capture_failures",
    "category_of",
    "check_constraints",
    "check_lines",
    "check_pattern",
    "check_range",
    "check_required",
    "check_type",
    "classify",
    "classify_violations",
    "conform",
    "explode_violations",
    "extract_typed",
    "parse_lines",
    "quality_summary",
    "run_counters",
    "split_by_status",
    "status_breakdown",
    "status_counts",
    "validate",
    "violations_by_category",
    "violations_by_field",
    "violations_column",
]
