"""Sinks: the clean table by year, the error channels and the text variant of the output.

A run writes up to four channels under two roots::

    <output>/year=<y>/part-*.snappy.parquet      clean records (the partitions channel)
    <errors>/rejects/channel=validation/part-*   one text line per violation
    <errors>/rejects/channel=parsing/part-*      malformed lines, verbatim
    <errors>/rejects/channel=framework/part-*    conversion failures: the reason, then the line

Every write replaces the channel's earlier output (Spark's overwrite mode), so a rerun never
mixes with a previous or interrupted one.  Files appear only when a write job commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.functions.text import single_line

# 500 MiB Parquet row groups, as large reads of a whole year favour.
ROW_GROUP_BYTES = 500 * 1024 * 1024
# Files that a task may write side by side; rows of further keys are sorted first.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16
CHANNELS = ("partitions", "validation", "parsing", "framework")


def cluster_by(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Bring all rows of a key value into one task, so each key's folder gets one data file.

    ``n`` sets the number of tasks (default: the session's shuffle partitions).  One task per
    key caps parallelism at the number of keys; use :func:`balance_by` for large keys.
    """
    return df.repartition(n, key) if n else df.repartition(key)


def balance_by(df: DataFrame, key: str) -> DataFrame:
    """Group rows by key for writing but let adaptive execution split oversized keys."""
    return df.hint("rebalance", key)


def write_partitioned(
    df: DataFrame,
    path: str,
    key: str = "year",
    mode: str = "overwrite",
    dynamic: bool = False,
    max_records_per_file: int | None = None,
    balance: bool = True,
) -> None:
    """Write Snappy Parquet in ``<key>=<value>`` folders with 500 MiB row groups.

    ``mode='overwrite'`` replaces all earlier output, including keys absent from ``df``;
    with ``dynamic=True`` only the key folders present in ``df`` are replaced.  Rows with a
    NULL key are refused, since they would land in a default folder nobody reads.
    Rows are grouped by key first, large keys in several tasks, so there are few files a key;
    with ``balance=False`` they are written as they are dealt out already.

    A task writes the files of its keys side by side, so it needn't sort its rows by key first, which would take
    memory for all rows of a large key.
    """
    df.sparkSession.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    df = balance_by(df, key) if balance else df
    writer = (
        df.write.mode(mode)
        .option("compression", "snappy")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .partitionBy(key)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def replace_output(df: DataFrame, path: str, key: str = "year") -> None:
    """Rewrite the whole clean table: years missing from ``df`` disappear too."""
    write_partitioned(df, path, key, mode="overwrite", dynamic=False)


def write_text(df: DataFrame, path: str, key: str = "year") -> None:
    """Write records as JSON Lines in ``<key>=<value>`` folders, replacing earlier output."""
    balance_by(df, key).write.mode("overwrite").option("compression", "none").partitionBy(key).json(path)


def violation_message(v: Column) -> Column:
    """One-line JSON message for a violation struct: level, schema and instance pointers,
    domain, keyword, message, the bound under its keyword's name, and what was found."""
    message = F.concat(
        F.lit("instance breaks '"), v["keyword"], F.lit("': expected "), F.coalesce(v["expected"], F.lit("?")),
        F.lit(", found "), F.coalesce(v["found"], F.lit("nothing")),
    )
    return F.to_json(
        F.struct(
            F.lit("error").alias("level"),
            F.struct(F.lit("#").alias("loadingURI"), v["schema_pointer"].alias("pointer")).alias("schema"),
            F.struct(v["pointer"].alias("pointer")).alias("instance"),
            F.lit("validation").alias("domain"),
            v["keyword"].alias("keyword"),
            message.alias("message"),
            F.create_map(v["keyword"], F.coalesce(v["expected"], F.lit(""))).alias("bound"),
            v["found"].alias("found"),
        )
    )


def violation_lines(checked: DataFrame, raw: str = "line") -> DataFrame:
    """Text rows ``<raw line> -> <message JSON>``, one per violation."""
    return checked.where(F.col("violation_count") > 0).select(
        F.explode(
            F.transform("violations", lambda v: F.concat(F.col(raw), F.lit(" -> "), violation_message(v)))
        ).alias("value")
    )


def write_violations(checked: DataFrame, path: str) -> None:
    """Write the validation channel as uncompressed text, one line per violation."""
    violation_lines(checked).write.mode("overwrite").option("compression", "none").text(path)


def rejected_entries(checked: DataFrame, raw: str = "line") -> DataFrame:
    """Each rejected line once, followed by its messages, one per line (a single text value)."""
    return checked.where(F.col("status").isin("malformed", "invalid", "failed")).select(
        F.concat_ws(
            "\n",
            F.col(raw),
            F.nullif(F.array_join(F.transform("violations", violation_message), "\n"), F.lit("")),
            F.when(F.col("status") == "failed", single_line(F.col("failure_reason"))),
        ).alias("value")
    )


def write_rejected(checked: DataFrame, path: str) -> None:
    rejected_entries(checked).write.mode("overwrite").option("compression", "none").text(path)


def malformed_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == "malformed")


def write_malformed(checked: DataFrame, path: str, raw: str = "line") -> None:
    """Write malformed lines verbatim to the parsing channel."""
    malformed_lines(checked).select(F.col(raw).alias("value")).write.mode("overwrite").option(
        "compression", "none"
    ).text(path)


def failure_entries(checked: DataFrame, raw: str = "line") -> DataFrame:
    """Framework-channel entries: the reason on one line (NOTHING when empty), then the line."""
    return checked.where(F.col("status") == "failed").select(
        F.concat(single_line(F.col("failure_reason")), F.lit("\n"), F.col(raw)).alias("value")
    )


def write_failures(checked: DataFrame, path: str) -> None:
    failure_entries(checked).write.mode("overwrite").option("compression", "none").text(path)
