"""feedvet: contract-driven ingestion of JSON Lines feeds on Spark.

Lines are parsed once into VARIANT, checked against a JSON Schema (draft 4) contract compiled
to column expressions, split by status, converted to typed records of an Avro output schema,
and written as year-partitioned Parquet with error channels beside it.
"""

from feedvet.operators import (
    Contract,
    check_lines,
    explode_violations,
    quality_summary,
    run_counters,
    status_counts,
    validate,
)
from feedvet.sources import output_record, read_feed, read_lines, read_placed_lines

__all__ = [
    "Contract",
    "check_lines",
    "explode_violations",
    "output_record",
    "quality_summary",
    "read_feed",
    "read_lines",
    "read_placed_lines",
    "run_counters",
    "status_counts",
    "validate",
]
