"""Keyed merges of readings: latest or first arrival per station-day, upserts and corrections.

Picking one row per key is an aggregation with ``max_by``/``min_by`` over the arrival order
(received_at, then source_file, then byte_offset), so each task pre-reduces its rows before
the shuffle instead of sorting whole keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATION_DAY = ("id", "year", "month", "day")
ARRIVAL = ("received_at", "source_file", "byte_offset")


def _arrival():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def pick_per_key(readings: DataFrame, key=STATION_DAY, latest: bool = True, carry=("value", "received_at")) -> DataFrame:
    """One row per key: the latest (or first) arrival, with the ``carry`` columns of that row."""
    payload = F.struct(*[F.col(c) for c in carry])
    chooser = F.max_by if latest else F.min_by
    return readings.groupBy(*key).agg(chooser(payload, _arrival()).alias("_pick")).select(
        *key, *[F.col(f"_pick.{c}").alias(c) for c in carry]
    )


def upsert(table: DataFrame, changes: DataFrame, key=STATION_DAY) -> DataFrame:
    """Replace every table row whose key occurs in ``changes`` by the change row; keep the rest.

    The keys are shuffled: Spark takes rows read from parsed documents for far smaller than they are, and would
    gather all keys in the driver to broadcast them.
    """
    cols = table.columns
    kept = table.join(changes.select(*key).distinct().hint("merge"), list(key), "left_anti")
    return kept.select(*cols).unionByName(changes.select(*cols))


def dedupe_deliveries(lines: DataFrame) -> DataFrame:
    """Keep each delivered line once: rows equal in source_file and byte_offset are copies.

    Lines without a byte_offset can't be told apart by it, so all of them stay.
    """
    unplaced = F.when(F.col("byte_offset").isNull(), F.monotonically_increasing_id())
    return lines.withColumn("_unplaced", unplaced).dropDuplicates(["source_file", "byte_offset", "_unplaced"]).drop("_unplaced")


def pair_corrections(readings: DataFrame, is_correction, key=STATION_DAY) -> DataFrame:
    """Pair each correction with the latest earlier non-correction delivery of its key.

    Earlier means strictly earlier ``received_at``; ties are broken by source_file, then
    byte_offset.  A window per key over arrival time carries the best earlier delivery
    forward, so each key is sorted once and no pairs are formed.
    """
    flagged = readings.withColumn("_corr", is_correction)
    # Microseconds from the written date and time, so that no session time zone shifts them.
    at = F.col("received_at")
    seconds = F.unix_date(at.cast("date")) * F.lit(86400).cast("bigint") + F.hour(at) * 3600 + F.minute(at) * 60
    ts = seconds * 1_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")
    w = Window.partitionBy(*key).orderBy(F.col("_ts")).rangeBetween(Window.unboundedPreceding, -1)
    candidate = F.when(~F.col("_corr"), _arrival())
    best = F.max_by(F.struct(F.col("value")), candidate).over(w)
    return (
        flagged.withColumn("_ts", ts)
        .withColumn("_prev", best)
        .where(F.col("_corr"))
        .select(
            "source_file", "byte_offset", *key,
            F.col("value").alias("new_value"),
            F.col("_prev.value").alias("old_value"),
            (F.col("value").cast("double") - F.col("_prev.value").cast("double")).alias("delta"),
        )
    )
