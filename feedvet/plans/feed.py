"""The station feed: its tables, run documents and the checked-line frame every job starts from.

A folder of tables holds ``reading_lines`` (one row per delivered line), ``schema_docs`` (the
contracts and output records a run takes), ``loaded_daily`` (the clean table of earlier loads)
and ``registered_years`` (the catalog's year partitions).  ``report_lines`` is a second feed, whose lines hold lists and
nested objects, and ``submitted_contracts`` are contracts handed in for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvet.functions.dates import is_real_date, reading_date
from feedvet.operators.checks import Contract
from feedvet.operators.quality import check_lines
from feedvet.sources.documents import (
    KIND_CONTRACT,
    KIND_RECORD,
    OutputRecord,
    contract_document,
    output_record,
    read_document,
    read_documents,
)
from feedvet.sources.lines import read_feed, table_path

# Fields a station reading carries on its line.
STATION_FIELDS = ("id", "year", "month", "day", "value")
# Key of one station-day.
STATION_DAY = ("id", "year", "month", "day")

# Document ids of the schema document table.
STANDARD_CONTRACT = 101
STRICT_CONTRACT = 102
EMPTY_CONTRACT = 103
FLAGS_CONTRACT = 104
STANDARD_RECORD = 201
REPORT_CONTRACT = 301
FEED_RECORD = 202

LINES = "reading_lines"
DOCUMENTS = "schema_docs"
LOADED = "loaded_daily"
REGISTERED = "registered_years"
REPORTS = "report_lines"
SUBMITTED = "submitted_contracts"


def feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_feed(spark, table_path(tables, LINES))


def contract(spark: SparkSession, tables: str, doc_id: int = STANDARD_CONTRACT) -> dict:
    return contract_document(read_document(spark, table_path(tables, DOCUMENTS), doc_id, KIND_CONTRACT))


def record(spark: SparkSession, tables: str, doc_id: int = STANDARD_RECORD) -> OutputRecord:
    return output_record(read_document(spark, table_path(tables, DOCUMENTS), doc_id, KIND_RECORD))


def report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the second feed: station reports with hourly temperatures."""
    return read_feed(spark, table_path(tables, REPORTS))


def report_contract(spark: SparkSession, tables: str) -> Contract:
    """The second feed's own contract; every part of a report is checked, also after other failures."""
    return Contract(read_document(spark, table_path(tables, SUBMITTED), REPORT_CONTRACT), deep=True)


def loaded(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, LOADED))


def registered(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, REGISTERED))


def checked(
    spark: SparkSession,
    tables: str,
    contract_id: int = STANDARD_CONTRACT,
    record_id: int = STANDARD_RECORD,
    deep: bool = False,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Every feed line with its document, violations, status and typed record."""
    source = feed_lines(spark, tables) if lines is None else lines
    docs = read_documents(spark, table_path(tables, DOCUMENTS), [contract_id, record_id])
    if docs[contract_id][0] != KIND_CONTRACT or docs[record_id][0] != KIND_RECORD:
        raise ValueError(f"document {contract_id} must be a contract and {record_id} an output record")
    compiled = Contract(contract_document(docs[contract_id][1]), deep=deep)
    return check_lines(source, compiled, output_record(docs[record_id][1]), STATION_FIELDS)


def valid_readings(checked_lines: DataFrame) -> DataFrame:
    """Valid lines as flat readings with lineage: record fields plus file, offset and arrival."""
    return checked_lines.where(F.col("status") == "valid").select(
        "record.*", "source_file", "byte_offset", "received_at"
    )


def clean(checked_lines: DataFrame, rec: OutputRecord) -> DataFrame:
    """Valid lines as clean records, in output-schema order."""
    return checked_lines.where(F.col("status") == "valid").select(
        *[F.col(f"record.{name}").alias(name) for name in rec.names]
    )


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add ``reading_date`` (NULL unless year, month and day form a Gregorian date)."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return readings.withColumn("reading_date", reading_date(y, m, d)).withColumn(
        "is_real_date", is_real_date(y, m, d)
    )
