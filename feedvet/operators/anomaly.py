"""Implausible readings: values far outside what a station normally reports in that month.

Normal ranges are learned from history (the clean table of earlier loads): the mean and standard
deviation per station and calendar month, blended with those of the month over all stations.  The
more readings a station has, the more its own range counts.  A reading is flagged when it lies more
than ``z`` standard deviations from its expected mean (the spread has a floor, so a station with
almost constant history does not flag every small change).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normal_ranges(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per station-month, per month) mean, spread and counts learned from history."""
    v = F.col("value").cast("double")
    station = history.groupBy("id", "month").agg(
        F.count(F.lit(1)).alias("n_station"),
        F.avg(v).alias("mean_station"),
        F.stddev_pop(v).alias("std_station"),
    )
    month = history.groupBy("month").agg(
        F.avg(v).alias("mean_month"),
        F.stddev_pop(v).alias("std_month"),
    )
    return station, month


def flag_anomalies(
    readings: DataFrame, history: DataFrame, z: float = 4.0, min_std: float = 1.0, half_trust: float = 30.0
) -> DataFrame:
    """Readings more than ``z`` spreads from what is normal for their station and month.

    With ``half_trust`` readings in history, a station's own range counts as much as the month's.
    Returns the flagged readings with the expected mean and spread, the z-score and
    ``station_share``, how much the station's own range counted (0 without history).
    """
    station, month = normal_ranges(history)
    joined = readings.join(station, ["id", "month"], "left").join(month, ["month"], "left")
    share = F.coalesce(F.col("n_station") / (F.col("n_station") + half_trust), F.lit(0.0))

    def blended(name: str):
        own, all_stations = F.col(f"{name}_station"), F.col(f"{name}_month")
        return F.coalesce(share * own + (1 - share) * all_stations, all_stations)

    mean, spread = blended("mean"), F.greatest(blended("std"), F.lit(min_std))
    return (
        joined.withColumn("expected_mean", mean)
        .withColumn("expected_std", spread)
        .withColumn("z_score", (F.col("value").cast("double") - mean) / spread)
        .withColumn("station_share", share)
        .where(F.abs(F.col("z_score")) > z)
        .select(
            "source_file", "byte_offset", "id", "year", "month", "day", "value",
            "expected_mean", "expected_std", "z_score", "station_share",
        )
    )
