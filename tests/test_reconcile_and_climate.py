"""Comparisons between feed, table and catalog, and station summaries over years, on readings made up for the tests."""

from collections import defaultdict
from datetime import date, timedelta

import duckdb
from feedvet.operators.reconcile import audit_partitions, compare_station_days
from feedvet.plans import loads, reports, summaries
from tests.conftest import tables

READING = "id string, year int, month int, day int, value float"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_station_days_on_either_side(spark):
    feed = spark.createDataFrame(
        [("A", 2000, 1, 1, 0.0), ("A", 2000, 1, 1, 2.0), ("A", 2000, 1, 2, 1.0), ("B", 2000, 2, 31, 1.0)], READING
    )
    table = spark.createDataFrame(
        [("A", 2000, 1, 1, 2.0), ("A", 2000, 1, 1, 2.0), ("A", 2000, 1, 1, -0.0), ("A", 2000, 1, 2, 1.5), (None, 2000, 1, 1, None)], READING
    )
    assert _rows(compare_station_days(feed, table)) == _rows(spark.createDataFrame([
        ("A", 2000, 1, 1, 2, 3, True),
        ("A", 2000, 1, 2, 1, 1, False),
        ("B", 2000, 2, 31, 1, 0, None),
        (None, 2000, 1, 1, 0, 1, None),
    ], "id string, year int, month int, day int, f bigint, t bigint, same boolean"))


def test_partitions_with_data_or_registration(spark):
    table = spark.createDataFrame([(1999,), (1999,), (2001,)], "year int")
    registered = spark.createDataFrame([(1999,), (1970,), (1970,)], "year int")
    assert _rows(audit_partitions(table, registered)) == [(1970, True, 0), (1999, True, 2), (2001, False, 1)]


def test_partition_audit_equals_reference_sql(spark):
    for scale in ("sf0.001", "odd"):
        folder = tables(scale)
        con = duckdb.connect()
        for name in ("loaded_daily", "registered_years"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        expected = sorted(con.execute(reports.PARTITION_AUDIT_SQL).fetchall(), key=repr)
        assert _rows(reports.partition_registry_audit(spark, folder)) == expected


def test_gaps_of_the_feed_equal_brute_force(spark):
    folder = tables("odd")
    dates = defaultdict(set)
    for r in summaries.clean_records(spark, folder).collect():
        try:
            dates[r["id"]].add(date(r["year"], r["month"], r["day"]))
        except ValueError:
            pass
    expected = []
    for station, seen in dates.items():
        day, start = min(seen), None
        while day <= max(seen):
            if day not in seen:
                start = start or day
            elif start:
                expected.append((station, start, day - timedelta(days=1), (day - start).days))
                start = None
            day += timedelta(days=1)
    assert _rows(summaries.station_gap_report(spark, folder)) == sorted(expected, key=repr)


def test_reconciled_rows_add_up(spark):
    folder = tables("odd")
    got = reports.reconcile_table_with_feed(spark, folder).collect()
    assert sum(r["feed_rows"] for r in got) == summaries.clean_records(spark, folder).count()
    assert sum(r["table_rows"] for r in got) == spark.read.parquet(f"{folder}/loaded_daily.parquet").count()
    assert len({r[:4] for r in got}) == len(got)


def test_every_channel_reads_back_whole(spark):
    got = {r["channel"]: (r["counted"], r["read_back"]) for r in loads.channel_round_trip(spark, tables("odd")).collect()}
    assert set(got) == {"partitions", "validation", "parsing", "framework"}
    assert all(counted == read for counted, read in got.values()) and got["partitions"][0] > 0


def test_output_is_queried_by_its_name(spark):
    folder = tables("odd")
    expected = defaultdict(list)
    for r in summaries.clean_records(spark, folder).collect():
        expected[r["year"]].append(r["id"])
    assert _rows(loads.query_output_by_name(spark, folder)) == sorted(
        (("station_daily", year, len(ids), len(set(ids))) for year, ids in expected.items()), key=repr
    )
