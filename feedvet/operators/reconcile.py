"""Comparing the loaded table with where it came from and with what the catalog shows of it.

Both sides of a comparison are stacked and grouped once instead of joined: rows are counted inside
each task first, and keys with NULLs or on one side only need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvet.operators.merge import STATION_DAY


def compare_station_days(feed: DataFrame, table: DataFrame, key=STATION_DAY) -> DataFrame:
    """Per key found on either side: rows on each, and whether both hold the same distinct values.

    ``same_values`` is NULL when one side has no rows.  A NULL value is a value of its own.
    """
    sides = feed.select(*key, "value", F.lit(1).alias("feed"), F.lit(0).alias("table")).unionAll(
        table.select(*key, "value", F.lit(0).alias("feed"), F.lit(1).alias("table"))
    )
    values = sides.groupBy(*key, "value").agg(F.sum("feed").alias("feed"), F.sum("table").alias("table"))
    feed_rows, table_rows = F.sum("feed"), F.sum("table")
    on_both = F.bool_and((F.col("feed") > 0) & (F.col("table") > 0))
    return values.groupBy(*key).agg(
        feed_rows.alias("feed_rows"),
        table_rows.alias("table_rows"),
        F.when((feed_rows > 0) & (table_rows > 0), on_both).alias("same_values"),
    )


def audit_partitions(table: DataFrame, registered: DataFrame, key: str = "year") -> DataFrame:
    """Per partition that holds data or is registered: whether queries can see it, and its rows."""
    sides = table.select(key, F.lit(False).alias("registered"), F.lit(1).alias("rows")).unionAll(
        registered.select(key, F.lit(True).alias("registered"), F.lit(0).alias("rows"))
    )
    return sides.groupBy(key).agg(F.bool_or("registered").alias("registered"), F.sum("rows").alias("rows"))
