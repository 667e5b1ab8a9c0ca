"""Structured Streaming ingestion over a landing folder of delivered line files."""

from feedvet.streaming.feed_stream import (
    LINE_SCHEMA,
    read_arrivals,
    read_changes,
    stream_etl,
    stream_first_arrival,
    stream_late_readings,
    stream_latest_upsert,
    stream_quality_by_hour,
    write_batch,
)

__all__ = [
    "LINE_SCHEMA",
    "read_arrivals",
    "read_changes",
    "stream_etl",
    "stream_first_arrival",
    "stream_late_readings",
    "stream_latest_upsert",
    "stream_quality_by_hour",
    "write_batch",
]
