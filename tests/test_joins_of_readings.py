"""Joins whose both sides grow with the feed gather neither of them in the driver."""

from feedvet.operators.clipping import sigma_clip
from feedvet.operators.merge import upsert


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _readings(spark):
    rows = [("XX0001", 2025, 1, 1, 1.0), ("XX0001", 2025, 1, 2, 2.0)]
    return spark.createDataFrame(rows, "id string, year int, month int, day int, value float")


def test_upsert_broadcasts_no_keys(spark):
    readings = _readings(spark)
    merged = upsert(readings, readings.where("day = 1"))
    assert merged.count() == 2 and "Broadcast" not in _plan(merged)


def test_clipping_broadcasts_no_groups(spark):
    clipped = sigma_clip(_readings(spark), ["id", "month"])
    assert clipped.count() == 1 and "Broadcast" not in _plan(clipped)
