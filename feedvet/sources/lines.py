"""Feed sources: delivered JSON Lines, either as raw text files or as a table of lines.

Every downstream operator works on the *line frame*: one row per delivered line with
``source_file``, ``byte_offset``, ``received_at`` and ``line``.  Blank lines are rows too,
because the quality counters count every line that arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedvet.workspace import lower_setting

# Packed lines take some 25 bytes each, so this is more than half a million of them.
TASK_BYTES = 16 * 1024 * 1024
TASK_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Parts into which shuffled rows are dealt at first; Spark then joins small ones, but can't split large groups of keys.
SHUFFLE_PARTS = 1000
SHUFFLE_PARTS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LINE_COLUMNS = ("source_file", "byte_offset", "received_at", "line")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan text files (a file, a directory or a glob), one row per line, blank lines included.

    Returns the line frame.  Text scans carry no byte positions, so ``byte_offset`` is NULL, unless
    :func:`read_placed_lines` reads the files; ``source_file`` comes from the scan's file metadata and
    ``received_at`` is the file's modification time.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths)
    return with_source_file(raw).select(
        "source_file",
        F.lit(None).cast("bigint").alias("byte_offset"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def _bytes_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each line's ``size`` into the bytes before it in its split; a task reads its splits one after another, in order."""
    split, total, origin = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, splits = batch.column("size").to_numpy(), batch.column("split").to_numpy()
        before = total + np.cumsum(sizes) - sizes
        fresh = np.append(split is None or splits[0] != split, splits[1:] != splits[:-1])
        origins = np.maximum.accumulate(np.where(fresh, before, origin))
        yield batch.set_column(batch.schema.get_field_index("size"), "size", pa.array(before - origins))
        split, total, origin = splits[-1], total + int(sizes.sum()), origins[-1]


def read_placed_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The line frame of text files with each line's ``byte_offset``: the bytes before it in its file.

    Lines end at LF or CRLF; a lone CR stays within its line.  In compressed files positions are those of the
    unpacked text.  A byte order mark at the start of a file isn't counted.

    Large files are read in splits, and where a split's first line begins follows from the bytes in the splits
    before it.  So the files are read twice, the first time only to measure lines; no line is shuffled for it.
    """
    raw = spark.read.option("lineSep", "\n").text([path] if isinstance(path, str) else list(path))
    lines = with_source_file(raw).select(
        "source_file",
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
        (F.octet_length("value") + 1).cast("bigint").alias("size"),
    )
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("source_file", "block").agg(F.sum("size").alias("bytes")).select(
        "source_file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start")
    )
    keyed = lines.withColumn("split", F.xxhash64("source_file", "block"))
    return keyed.mapInArrow(_bytes_before, keyed.schema).join(splits, ["source_file", "block"]).select(
        "source_file",
        (F.col("start") + F.col("size")).alias("byte_offset"),
        "received_at",
        F.regexp_replace("line", "\r\\z", "").alias("line"),
    )


def with_source_file(df: DataFrame, full_path: bool = True) -> DataFrame:
    """Add each row's input file, taken from the file scan's hidden metadata column."""
    field = "file_path" if full_path else "file_name"
    return df.withColumn("source_file", F.col(f"_metadata.{field}"))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (Parquet with the four line-frame columns).

    Checking a line takes far longer than reading it, so a task takes at most ``TASK_BYTES`` of files; this call
    lowers the session's setting to that.  Larger row groups stay whole.

    Grouping and joining readings takes memory for all rows of a part, so the session deals them into at least
    ``SHUFFLE_PARTS`` parts from then on.
    """
    lower_setting(spark, TASK_BYTES_CONF, TASK_BYTES)
    if int(spark.conf.get(SHUFFLE_PARTS_CONF, None) or 0) < SHUFFLE_PARTS:
        spark.conf.set(SHUFFLE_PARTS_CONF, SHUFFLE_PARTS)
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
