"""Catalog jobs over the clean table's storage: register, attach years, read with pruning.

The storage is a folder of year folders (``<y>`` or ``year=<y>``).  ``registered_years``
lists the partitions the catalog should show, with each folder relative to a warehouse root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedvet.operators.catalog import (
    add_partition,
    attach_found,
    attach_registered,
    partition_folders,
    read_table,
    register_table,
)
from feedvet.plans import feed

# Table columns: data columns, then the partition column.
TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("value", T.FloatType()),
    T.StructField("year", T.IntegerType()),
])
TABLE_COLS = ("id", "month", "day", "value", "year")


def _name(prefix: str = "station_daily") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def _rows_per_year(df: DataFrame) -> DataFrame:
    return df.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def register_and_read(spark: SparkSession, tables: str, location: str, warehouse: str) -> DataFrame:
    """Drop and recreate the external table, attach exactly the registered years, read it all."""
    name = _name()
    register_table(spark, name, location, TABLE_SCHEMA, "year")
    attach_registered(spark, name, feed.registered(spark, tables), warehouse)
    return read_table(spark, name).select(*TABLE_COLS)


def attach_all_years(spark: SparkSession, location: str) -> DataFrame:
    """Register the storage and attach every year folder found; rows per visible year."""
    name = _name()
    register_table(spark, name, location, TABLE_SCHEMA, "year")
    attach_found(spark, name, location, "year")
    return _rows_per_year(read_table(spark, name))


def read_selected_years(
    spark: SparkSession, tables: str, location: str, warehouse: str, first: int = 1995, last: int = 2004
) -> DataFrame:
    """Rows of registered years ``first``..``last``; only those year folders are scanned."""
    name = _name()
    register_table(spark, name, location, TABLE_SCHEMA, "year")
    attach_registered(spark, name, feed.registered(spark, tables), warehouse)
    return read_table(spark, name, (first, last)).select(*TABLE_COLS)


def add_one_partition(spark: SparkSession, tables: str, location: str, warehouse: str, year: int = 2025) -> DataFrame:
    """Attach one more year folder to the registered table; rows per visible year."""
    name = _name()
    register_table(spark, name, location, TABLE_SCHEMA, "year")
    attach_registered(spark, name, feed.registered(spark, tables), warehouse)
    folder = dict(partition_folders(spark, location, "year")).get(year)
    if folder is None:
        raise ValueError(f"no folder for year {year} under {location}")
    add_partition(spark, name, {"year": year}, folder)
    return _rows_per_year(read_table(spark, name))
