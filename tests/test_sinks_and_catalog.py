"""Writes, reruns and the catalog, on made-up lines in fresh folders."""

import glob
import os

from pyspark.sql import functions as F
from feedvet.operators.sinks import OPEN_FILES_CONF, write_partitioned
from feedvet.workspace import list_files


def _line(year, value=1.5, month=3):
    return f'{{"id": "XAW00123456", "year": {year}, "month": {month}, "day": 1, "value": {value}}}'


def test_writing_years_side_by_side_keeps_the_order_of_rows(spark, workdir):
    rows = spark.range(1000).selectExpr("id AS n", "CAST(2000 + id % 3 AS INT) AS year").coalesce(1)
    write_partitioned(rows, workdir + "/years", "year", balance=False)
    assert int(spark.conf.get(OPEN_FILES_CONF)) > 1
    assert len(list_files(spark, workdir + "/years")) == 3
    assert [r["n"] for r in spark.read.parquet(workdir + "/years").where("year = 2001").collect()] == list(range(1, 1000, 3))
