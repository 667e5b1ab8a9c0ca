"""Small builders shared by the tests."""

import json

from pyspark.sql import functions as F

from feedvet.operators.quality import check_lines
from feedvet.sources.documents import output_record

STATION_FIELDS = ("id", "year", "month", "day", "value")
# A station contract and output record written out for the tests.
STANDARD = {
    "type": "object",
    "properties": {
        "id": {"type": "string", "pattern": "[A-Z]{2,2}[0-9]{4,9}[A-Z]{0,4}"},
        "year": {"type": "integer", "minimum": 1900},
        "month": {"type": "integer", "minimum": 1, "maximum": 12},
        "day": {"type": "integer"},
        "value": {"type": "number", "minimum": -273.15, "maximum": 100.0},
    },
    "required": ["id", "year", "month", "day", "value"],
}
RECORD = output_record(json.dumps({
    "type": "record", "name": "daily",
    "fields": [
        {"name": "id", "type": "string", "default": "NULL"},
        {"name": "year", "type": "int"},
        {"name": "month", "type": "int"},
        {"name": "day", "type": "int"},
        {"name": "value", "type": "float"},
    ],
}))


def line_frame(spark, lines, received="2025-03-01 10:00:00", source="incoming/test.jsonl"):
    rows = [(source, i * 100, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string")
    return df.withColumn("received_at", F.lit(received).cast("timestamp_ntz")).select(
        "source_file", "byte_offset", "received_at", "line"
    )


def check(spark, lines, contract=None, deep=False, record=RECORD):
    return check_lines(line_frame(spark, lines), contract or STANDARD, record, STATION_FIELDS, deep=deep)


def statuses(spark, lines, **kw):
    rows = check(spark, lines, **kw).orderBy("byte_offset").select("status").collect()
    return [r["status"] for r in rows]


def keywords(spark, lines, **kw):
    rows = check(spark, lines, **kw).orderBy("byte_offset").select(
        F.transform("violations", lambda v: F.concat(v["keyword"], F.lit("@"), v["pointer"])).alias("k")
    ).collect()
    return [sorted(r["k"]) for r in rows]
