"""Load jobs: full runs, channel writes, reruns, partial overwrites, appends and upserts.

Jobs that take only a folder of tables write into a fresh folder under the session's
checkpoint root and return what they read back from it.  Jobs that change an existing table
take its location as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvet.operators.catalog import preview
from feedvet.operators.merge import pick_per_key, upsert
from feedvet.operators.sinks import (
    cluster_by,
    failure_entries,
    rejected_entries,
    violation_lines,
    write_partitioned,
    write_text,
)
from feedvet.plans import feed, replay
from feedvet.plans.etl import RUN_COUNTERS, counters_frame, run_etl
from feedvet.plans.reports import malformed_lines
from feedvet.workspace import cut_lineage, scratch

RECORD_COLS = ("id", "year", "month", "day", "value")
STATION_DAY = ("id", "year", "month", "day")
# Parsed-back form of a violation log message.
_MESSAGE_SCHEMA = "keyword string, schema struct<pointer: string>, instance struct<pointer: string>"


def read_clean(spark: SparkSession, path: str, cols=RECORD_COLS) -> DataFrame:
    """Read a clean table written by year, in record order."""
    return spark.read.parquet(path).select(*cols)


def _run(spark: SparkSession, tables: str, output: str, contract_id: int = feed.STANDARD_CONTRACT,
         record_id: int = feed.STANDARD_RECORD, lines: DataFrame | None = None):
    return run_etl(
        spark,
        feed.feed_lines(spark, tables) if lines is None else lines,
        output,
        feed.record(spark, tables, record_id),
        feed.contract(spark, tables, contract_id),
        errors=f"{output}-errors",
        line_fields=feed.STATION_FIELDS,
    )


def run_daily_etl(spark: SparkSession, tables: str) -> DataFrame:
    """The full standard run into a fresh output folder; returns its nine counters."""
    run = _run(spark, tables, scratch(spark, "daily"))
    return counters_frame(spark, run.counters).select(*RUN_COUNTERS)


def write_all_channels(spark: SparkSession, tables: str) -> DataFrame:
    """One pass writes clean rows, violation log, malformed lines and failure log; records per
    non-empty channel."""
    run = _run(spark, tables, scratch(spark, "channels"))
    rows = [(name, int(n)) for name, n in run.channels.items() if n > 0]
    return spark.createDataFrame(rows, "channel string, records bigint")


def channel_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Per channel of a run, the records it counted and those found in its files; both are equal.

    A lost or split record would show here, such as one whose line holds a carriage return.
    """
    out = scratch(spark, "round-trip")
    run = _run(spark, tables, out)
    counted = spark.createDataFrame([(name, int(n)) for name, n in run.channels.items()], "channel string, counted bigint")
    clean = spark.read.schema("year int").parquet(out).select(F.lit("partitions").alias("channel"))
    # With the schema given, a run without any reject reads as no rows.
    rejects = spark.read.schema("value string, channel string").option("lineSep", "\n").text(f"{out}-errors/rejects")
    stored = clean.unionAll(rejects.select("channel")).groupBy("channel").agg(F.count("*").alias("lines"))
    lines_each = F.when(F.col("channel") == "framework", 2).otherwise(1)  # the reason, then the line
    read_back = F.coalesce((F.col("lines") / lines_each).cast("bigint"), F.lit(0).cast("bigint"))
    return counted.join(stored, "channel", "left").select("channel", "counted", read_back.alias("read_back"))


def query_output_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ingestion twice, then query its output by the table name that the run returned."""
    out = scratch(spark, "by-name")
    _run(spark, tables, out)
    table = _run(spark, tables, out).table
    return spark.table(table).groupBy("year").agg(
        F.count("*").alias("readings"), F.count_distinct("id").alias("stations")
    ).select(F.lit(table).alias("table_name"), "year", "readings", "stations")


def ingest_unvalidated(spark: SparkSession, tables: str) -> DataFrame:
    """Run with the empty contract: every line that converts is loaded; read back."""
    out = scratch(spark, "unvalidated")
    _run(spark, tables, out, contract_id=feed.EMPTY_CONTRACT)
    return read_clean(spark, out)


def ingest_strict_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Run with the strict contract; read back the clean rows."""
    out = scratch(spark, "strict")
    _run(spark, tables, out, contract_id=feed.STRICT_CONTRACT)
    return read_clean(spark, out)


def ingest_nested_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the station reports, whose lines hold lists and nested objects, under their own contract; read back."""
    out = scratch(spark, "reports")
    contract, record = feed.report_contract(spark, tables), feed.record(spark, tables)
    run_etl(spark, feed.report_lines(spark, tables), out, record, contract, line_fields=feed.STATION_FIELDS, table="station_reports")
    return read_clean(spark, out)


def replay_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Load the feed under the strict contract, then run what it rejected again under the standard one.

    Returns the loaded records with the run that loaded them, 1 or 2.
    """
    root, record = scratch(spark, "replay"), feed.record(spark, tables)
    replay.load(feed.feed_lines(spark, tables), root, feed.contract(spark, tables, feed.STRICT_CONTRACT), record, feed.STATION_FIELDS)
    replay.replay(spark, root, feed.contract(spark, tables), record, feed.STATION_FIELDS)
    return replay.loaded(spark, root, record)


def rerun_into(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Run the standard ingestion into an existing output folder; read back what it holds."""
    _run(spark, tables, output)
    return read_clean(spark, output)


def _clean(spark: SparkSession, tables: str, lines: DataFrame | None = None) -> DataFrame:
    return feed.clean(feed.checked(spark, tables, lines=lines), feed.record(spark, tables))


def write_year_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Write clean records as Snappy Parquet, one data file per year folder; report per folder."""
    out = scratch(spark, "years")
    clean = _clean(spark, tables)
    write_partitioned(cluster_by(clean, "year"), out, "year", mode="overwrite", balance=False)
    written = spark.read.parquet(out)
    return written.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("value").cast("double")).alias("value_sum")
    )


def write_text_output(spark: SparkSession, tables: str) -> DataFrame:
    """Write clean records as JSON Lines by year, then read them back."""
    out = scratch(spark, "text")
    write_text(_clean(spark, tables), out, "year")
    schema = "id string, month int, day int, value float, year int"
    return spark.read.schema(schema).json(out).select(*RECORD_COLS)


def preview_output(spark: SparkSession, tables: str) -> DataFrame:
    """The first five written clean records by id, year, month, day, value."""
    out = scratch(spark, "preview")
    write_partitioned(_clean(spark, tables), out, "year", mode="overwrite")
    return preview(spark, out, 5, list(RECORD_COLS)).select(*RECORD_COLS)


def violation_log(spark: SparkSession, tables: str) -> DataFrame:
    """Write the validation channel, then parse each log line back into its parts."""
    out = scratch(spark, "validation")
    violation_lines(feed.checked(spark, tables)).write.mode("overwrite").option("compression", "none").text(out)
    logged = spark.read.option("lineSep", "\n").text(out)
    entry = r'(?s)^(.*) -> (\{"level":"error",.*)$'  # a raw line may hold any line end but LF
    parts = F.regexp_extract("value", entry, 1)
    message = F.from_json(F.regexp_extract("value", entry, 2), _MESSAGE_SCHEMA)
    return logged.select(
        parts.alias("raw"),
        message["keyword"].alias("keyword"),
        message["instance"]["pointer"].alias("instance_pointer"),
        message["schema"]["pointer"].alias("schema_pointer"),
    )


def malformed_lines_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Write malformed lines verbatim to a parsing channel; return them with file and offset."""
    malformed = cut_lineage(malformed_lines(spark, tables))
    malformed.select(F.col("line").alias("value")).write.mode("overwrite").option("compression", "none").text(
        scratch(spark, "parsing")
    )
    return malformed.select("source_file", "byte_offset", "line")


def conversion_failures_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Log conversion failures to a framework channel; return them with field and reason."""
    checked = cut_lineage(feed.checked(spark, tables).where(F.col("status") == "failed").select(
        "source_file", "byte_offset", "line", "status", "failure_field", "failure_reason"
    ))
    failure_entries(checked).write.mode("overwrite").option("compression", "none").text(scratch(spark, "framework"))
    return checked.where(F.col("status") == "failed").select(
        "source_file", "byte_offset", "line",
        F.col("failure_field").alias("field"), F.col("failure_reason").alias("reason"),
    )


def quarantine_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Set rejected lines aside in a quarantine table beside the clean one; read it back."""
    root = scratch(spark, "quarantine")
    checked = cut_lineage(feed.checked(spark, tables).where(F.col("status") != "valid").select(
        "source_file", "byte_offset", "line", "status", "violations", "failure_reason", "received_at"
    ))
    rejected = checked.select(
        "source_file", "byte_offset", "line", "status",
        F.array_sort(F.transform("violations", lambda v: v["keyword"])).alias("keywords"),
        "received_at",
    )
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    rejected_entries(checked).write.mode("overwrite").option("compression", "none").text(f"{root}/rejected")
    return spark.read.parquet(f"{root}/quarantine")


def overwrite_years(spark: SparkSession, tables: str, table: str) -> DataFrame:
    """Reload the feed into a year-partitioned table, replacing only the years it contains."""
    write_partitioned(_clean(spark, tables), table, "year", mode="overwrite", dynamic=True)
    return read_clean(spark, table)


def append_drops(spark: SparkSession, tables: str, table: str, since: str) -> DataFrame:
    """Validate lines received at or after ``since`` and append their clean rows to the table."""
    lines = feed.feed_lines(spark, tables).where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
    write_partitioned(_clean(spark, tables, lines), table, "year", mode="append")
    return read_clean(spark, table)


def upsert_latest(spark: SparkSession, tables: str, table: str) -> DataFrame:
    """Merge the feed into a station-day table: the latest valid delivery of a key replaces all
    table rows of that key.  Only the year folders holding changed keys are rewritten."""
    valid = feed.valid_readings(feed.checked(spark, tables))
    winners = cut_lineage(pick_per_key(valid, STATION_DAY, latest=True, carry=("value",)))
    current = read_clean(spark, table)
    years = winners.select("year").distinct()
    affected = current.join(years, "year", "left_semi")
    merged = cut_lineage(upsert(affected.select(*RECORD_COLS), winners.select(*RECORD_COLS), STATION_DAY))
    write_partitioned(merged, table, "year", mode="overwrite", dynamic=True)
    return read_clean(spark, table)
