"""Plan shape: one parse per line, no Python on the checking path, one exchange for counters."""

import re

from pyspark.sql import functions as F

from feedvet.operators.quality import status_counts
from feedvet.plans import feed, summaries
from feedvet.sources.lines import SHUFFLE_PARTS, TASK_BYTES, read_feed
from feedvet.workspace import list_files
from tests.conftest import tables
from tests.helpers import line_frame

FOLDER = tables("sf0.001")


def _plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_one_parse_and_no_python(spark):
    plan = _plan(status_counts(feed.checked(spark, FOLDER)))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_clean_records_parse_once_and_stay_narrow(spark):
    plan = _plan(summaries.clean_records(spark, FOLDER))
    assert plan.count("parseJson") == 1
    assert "HashAggregate" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = summaries.yearly_valid_totals(spark, FOLDER)
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_numbers_are_read_from_their_digits(spark):
    checked = status_counts(feed.checked(spark, FOLDER))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert "IntegerType" not in plan and "DecimalType" not in plan


def test_lines_of_many_files_are_dealt_to_small_tasks(spark, workdir):
    files = 200
    line_frame(spark, ["{}"] * files).repartition(files).write.option("maxRecordsPerFile", 1).parquet(workdir + "/lines")
    written = len(list_files(spark, workdir + "/lines"))
    opening = 4 * 1024 * 1024  # what Spark counts for opening a file
    assert read_feed(spark, workdir + "/lines").rdd.getNumPartitions() >= written * opening // TASK_BYTES


def test_readings_are_grouped_in_small_parts(spark):
    plan = summaries.duplicate_readings(spark, FOLDER)._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)]
    assert parts and min(parts) >= SHUFFLE_PARTS
