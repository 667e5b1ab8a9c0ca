"""Loads that keep what they reject, so that a later run with another contract can take it up again.

Each run writes one folder below a common root, in one write: rows that loaded under ``outcome=loaded``, by year, and
rejected lines, whole, under ``outcome=quarantined``.  A run counts once that write is complete.  What the newest
complete run quarantined is the quarantine; a replay reads nothing else.  A stopped replay leaves no trace for
readers, and running it again takes its place, so no line is ever loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedvet.operators.quality import STATUSES, check_lines
from feedvet.operators.sinks import balance_by
from feedvet.sources.documents import OutputRecord
from feedvet.sources.lines import LINE_COLUMNS
from feedvet.workspace import list_dirs, path_exists

LOADED, QUARANTINED = "loaded", "quarantined"


def complete_runs(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all complete runs below ``root``."""
    runs = [int(name.removeprefix("run=")) for name in list_dirs(spark, root) if name.startswith("run=")]
    return sorted(n for n in runs if path_exists(spark, f"{root}/run={n}/_SUCCESS"))


def _schema(record: OutputRecord) -> T.StructType:
    fields = [T.StructField(f"line_{c}", T.TimestampNTZType() if c == "received_at" else T.LongType() if c == "byte_offset" else T.StringType()) for c in LINE_COLUMNS]
    kept = [*record.struct_type().fields, *fields, T.StructField("status", T.StringType()), T.StructField("keywords", T.ArrayType(T.StringType()))]
    return T.StructType([T.StructField(f.name, f.dataType) for f in kept] + [T.StructField("outcome", T.StringType()), T.StructField("run", T.IntegerType())])


def _read(spark: SparkSession, root: str, record: OutputRecord, runs: list[int], outcome: str) -> DataFrame:
    schema = _schema(record)
    if not runs:
        return spark.createDataFrame([], schema)
    folders = [f"{root}/run={n}" for n in runs]
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).where(F.col("outcome") == outcome)


def loaded(spark: SparkSession, root: str, record: OutputRecord) -> DataFrame:
    """All loaded records, with the ``run`` that loaded each."""
    return _read(spark, root, record, complete_runs(spark, root), LOADED).select(*record.names, "run")


def quarantined(spark: SparkSession, root: str, record: OutputRecord) -> DataFrame:
    """The lines that no run could load yet, with the ``status`` and the broken ``keywords`` of the newest run."""
    rows = _read(spark, root, record, complete_runs(spark, root)[-1:], QUARANTINED)
    return rows.select(*[F.col(f"line_{c}").alias(c) for c in LINE_COLUMNS], "status", "keywords")


def load(lines: DataFrame, root: str, contract, record: OutputRecord, line_fields) -> dict[str, int]:
    """Check lines and write them as the next run.  Returns the number of lines of each status, counted by the write."""
    spark = lines.sparkSession
    number = max(complete_runs(spark, root), default=0) + 1
    checked, counts = check_lines(lines, contract, record, line_fields), Observation()
    valid = F.col("status") == "valid"
    rows = checked.select(
        *[F.when(valid, F.col(f"record.{name}")).alias(name) for name in record.names],
        *[F.when(~valid, F.col(c)).alias(f"line_{c}") for c in LINE_COLUMNS],
        "status",
        F.when(~valid, F.array_sort(F.transform("violations", lambda v: v["keyword"]))).alias("keywords"),
        F.when(valid, LOADED).otherwise(QUARANTINED).alias("outcome"),
    )
    # Counted after the shuffle, in the tasks that write: earlier tasks can run again when an executor is lost.
    counted = balance_by(rows, "year").observe(counts, *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    writer = counted.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("outcome", "year").parquet(f"{root}/run={number}")
    return {status: int(n) for status, n in counts.get.items()}


def replay(spark: SparkSession, root: str, contract, record: OutputRecord, line_fields) -> dict[str, int]:
    """Run the quarantined lines again under another contract; see :func:`load`."""
    return load(quarantined(spark, root, record).select(*LINE_COLUMNS), root, contract, record, line_fields)
