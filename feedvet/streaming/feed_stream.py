"""Ingestion as a stream: delivered files arrive in a landing folder and are checked as they come.

The file source takes files oldest first, bounded in number or in bytes per micro-batch, and records its
progress in the query's checkpoint, so a stopped query resumes where it left off.  Sinks are
exactly-once:

* the parquet file sink keeps a commit log of its own;
* ``foreachBatch`` sinks write each micro-batch into folders named after the batch id with
  dynamic partition overwrite, so a replayed batch replaces its own output instead of
  adding to it;
* keyed tables are kept as a log of per-batch changes and read back as the newest change per
  key (merge on read).

Each micro-batch has fixed costs, so many small files want a bound in bytes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedvet.operators import readings as R
from feedvet.operators.merge import ARRIVAL, pick_per_key
from feedvet.operators.quality import check_lines
from feedvet.operators.sinks import balance_by, failure_entries, violation_lines
from feedvet.plans.etl import check_arguments

LINE_SCHEMA = "source_file string, byte_offset bigint, received_at timestamp_ntz, line string"
STATION_DAY = ["id", "year", "month", "day"]
RECORD_COLS = ["id", "year", "month", "day", "value"]
BATCH = "batch"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_BOUND_CONF = "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"


def read_arrivals(
    spark: SparkSession, landing: str, files_per_trigger: int = 25, schema: str = LINE_SCHEMA, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream line files (Parquet with the line-frame columns) from a landing folder, oldest first.

    A micro-batch takes ``files_per_trigger`` files or, if given, files of ``bytes_per_trigger`` together.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=(), fmt: str = "parquet") -> None:
    """Write one micro-batch into its own ``batch=<id>`` folders; a replay overwrites them."""
    for key in partition_by:  # else each task would write a file for each value
        df = balance_by(df, key)
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .format(fmt)
        .save(path)
    )


def read_changes(spark: SparkSession, path: str, key: list[str], cols: list[str], order=(BATCH,)) -> DataFrame:
    """Read a keyed change log as a table: per key, the row that is last by ``order``, the newest batch's by default."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return log.groupBy(*key).agg(latest.alias("_row")).select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def _checked(stream: DataFrame, rec, compiled, line_fields) -> DataFrame:
    return check_lines(stream, compiled, rec, line_fields)


def stream_etl(
    stream: DataFrame,
    output: str,
    errors: str,
    checkpoint: str,
    output_schema,
    contract,
    line_fields=("id", "year", "month", "day", "value"),
) -> StreamingQuery:
    """Check arriving lines and append clean rows by year; rejects go to the error channels.

    Runs until the landing folder is drained (available-now trigger) and can be started
    again at any time: the checkpoint holds which files were taken.
    """
    rec, compiled, paths = check_arguments(stream.sparkSession, None, output, errors, output_schema, contract)

    def each(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(batch, compiled, rec, line_fields).select(
            "line", "status", "violations", "violation_count", "record", "failure_reason"
        )
        checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean = checked.where(F.col("status") == "valid").select(
                *[F.col(f"record.{n}").alias(n) for n in rec.names]
            )
            write_batch(clean, paths.output, batch_id, ("year",))
            for frame, path in (
                (violation_lines(checked), paths.channel("validation")),
                (checked.where(F.col("status") == "malformed").select(F.col("line").alias("value")), paths.channel("parsing")),
                (failure_entries(checked), paths.channel("framework")),
            ):
                frame.write.mode("overwrite").option("compression", "none").text(f"{path}/{BATCH}={batch_id}")
        finally:
            checked.unpersist()

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def stream_quality_by_hour(stream: DataFrame, output: str, checkpoint: str, record, contract,
                           line_fields=("id", "year", "month", "day", "value")) -> StreamingQuery:
    """Keep line counts by status per hour of arrival; changed hours are logged per batch."""
    rec, compiled, _ = check_arguments(stream.sparkSession, None, output, None, record, contract)
    checked = _checked(stream, rec, compiled, line_fields)
    counts = checked.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("malformed", "invalid", "failed", "valid")],
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def _valid_stream(stream: DataFrame, rec, compiled, line_fields) -> DataFrame:
    checked = _checked(stream, rec, compiled, line_fields)
    return checked.where(F.col("status") == "valid").select(
        "record.*", "source_file", "byte_offset", "received_at"
    )


def stream_first_arrival(stream: DataFrame, output: str, checkpoint: str, record, contract,
                         line_fields=("id", "year", "month", "day", "value")) -> StreamingQuery:
    """Emit each station-day once, at its first delivery; seen keys live in the query's state.

    A key comes again only if an even earlier delivery of it turns up late, so the newest change holds.
    The state is kept in RocksDB, as the seen keys of a long feed outgrow an executor's memory.
    """
    spark = stream.sparkSession
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    spark.conf.set(ROCKSDB_BOUND_CONF, "true")
    rec, compiled, _ = check_arguments(spark, None, output, None, record, contract)
    # The time is one for a whole micro-batch, also when it is replayed.
    valid = _valid_stream(stream, rec, compiled, line_fields).withColumn("seen_at", F.current_timestamp())
    first = F.min(F.struct(*ARRIVAL, "value", "seen_at"))
    seen = valid.groupBy(*STATION_DAY).agg(first.alias("_first"), F.max("seen_at").alias("_now"))
    firsts = seen.where(F.col("_first.seen_at") == F.col("_now")).select(*STATION_DAY, "_first.value", "_first.received_at")
    query = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def stream_late_readings(stream: DataFrame, output: str, checkpoint: str, record, contract, days: int = 30,
                         line_fields=("id", "year", "month", "day", "value")) -> StreamingQuery:
    """Append valid readings arriving more than ``days`` after their date to their own table."""
    rec, compiled, _ = check_arguments(stream.sparkSession, None, output, None, record, contract)
    late = R.late_readings(_valid_stream(stream, rec, compiled, line_fields), days)
    query = (
        late.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    return _run(query)


def stream_latest_upsert(stream: DataFrame, output: str, checkpoint: str, record, contract,
                         line_fields=("id", "year", "month", "day", "value")) -> StreamingQuery:
    """Keep the last delivery per station-day; each batch logs its own last delivery of every key it holds.

    Read the log back with :func:`read_changes` in the order of ``ARRIVAL``.  Nothing but the log is kept between
    batches, so a batch costs the same however large the table has become.
    """
    rec, compiled, _ = check_arguments(stream.sparkSession, None, output, None, record, contract)

    def each(batch: DataFrame, batch_id: int) -> None:
        valid = _valid_stream(batch, rec, compiled, line_fields)
        write_batch(pick_per_key(valid, STATION_DAY, carry=("value", *ARRIVAL)), output, batch_id)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)
