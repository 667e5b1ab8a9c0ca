"""Keyed streams over several increments, stopped and started again between them."""

from feedvet.operators.merge import ARRIVAL
from feedvet.streaming import read_arrivals, read_changes, stream_first_arrival, stream_latest_upsert
from tests.helpers import RECORD, STANDARD, line_frame

KEY = ["id", "year", "month", "day"]


def _deliver(spark, landing, hour, *readings):
    """Put a file of made-up readings (day, value) into the landing folder."""
    lines = [f'{{"id": "XX0001", "year": 2025, "month": 1, "day": {day}, "value": {value}}}' for day, value in readings]
    line_frame(spark, lines, f"2025-01-05 {hour:02}:00:00", f"{hour:02}.jsonl").coalesce(1).write.mode("append").parquet(landing)


def _stream_twice(spark, workdir, job):
    landing, out = f"{workdir}/landing", f"{workdir}/out"
    for hour, readings in ((1, [(1, 1.0), (1, 2.0), (2, 3.0)]), (2, [(1, 4.0), (3, 5.0)])):
        _deliver(spark, landing, hour, *readings)
        job(read_arrivals(spark, landing, bytes_per_trigger=1), out, f"{workdir}/checkpoint", RECORD, STANDARD)
    return out


def test_first_arrivals_come_once(spark, workdir):
    out = _stream_twice(spark, workdir, stream_first_arrival)
    assert sorted((r["day"], r["value"]) for r in spark.read.parquet(out).collect()) == [(1, 1.0), (2, 3.0), (3, 5.0)]


def test_latest_value_holds_in_any_order_of_batches(spark, workdir):
    out = _stream_twice(spark, workdir, stream_latest_upsert)
    _deliver(spark, f"{workdir}/landing", 0, (3, 6.0), (4, 7.0))  # sent before the others, but arrives after them
    stream_latest_upsert(read_arrivals(spark, f"{workdir}/landing"), out, f"{workdir}/checkpoint", RECORD, STANDARD)
    table = read_changes(spark, out, KEY, ["value"], order=ARRIVAL)
    assert sorted((r["day"], r["value"]) for r in table.collect()) == [(1, 4.0), (2, 3.0), (3, 5.0), (4, 7.0)]
