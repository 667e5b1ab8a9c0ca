"""Jobs over the valid readings of the feed: clean records, summaries, calendar and arrival views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvet.operators import readings as R
from feedvet.operators.anomaly import flag_anomalies
from feedvet.operators.climate import missing_days, monthly_anomalies
from feedvet.operators.clipping import sigma_clip
from feedvet.operators.merge import dedupe_deliveries, pair_corrections
from feedvet.plans import feed

RECORD_COLS = ("id", "year", "month", "day", "value")


def _valid(spark: SparkSession, tables: str, **kwargs) -> DataFrame:
    return feed.valid_readings(feed.checked(spark, tables, **kwargs))


def clean_records(spark: SparkSession, tables: str) -> DataFrame:
    """The typed five-field record of every valid line."""
    return feed.clean(feed.checked(spark, tables), feed.record(spark, tables))


def clean_records_with_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records with the file and offset of the line they came from."""
    return _valid(spark, tables).select(*RECORD_COLS, "source_file", "byte_offset")


def conform_with_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows in the feed record's field order; fields the feed never sets take defaults."""
    checked = feed.checked(spark, tables, record_id=feed.FEED_RECORD)
    return feed.clean(checked, feed.record(spark, tables, feed.FEED_RECORD))


def ingest_deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Clean records after keeping each delivered line (file, offset) once."""
    lines = dedupe_deliveries(feed.feed_lines(spark, tables))
    return feed.clean(feed.checked(spark, tables, lines=lines), feed.record(spark, tables))


def yearly_valid_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per reading year: valid readings and the sum of their values."""
    return R.yearly_totals(_valid(spark, tables))


def daily_mean_per_station_date(spark: SparkSession, tables: str) -> DataFrame:
    """One figure per station and date: readings, mean, min and max."""
    return R.daily_summary(_valid(spark, tables))


def monthly_mean_by_station(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and month: readings, days reported, mean, min and max."""
    return R.monthly_summary(_valid(spark, tables))


def station_year_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and year: share of calendar days with a valid reading."""
    return R.year_coverage(_valid(spark, tables))


def calendar_invalid_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records whose year, month and day form no real date."""
    return R.calendar_invalid(_valid(spark, tables)).select(
        "source_file", "byte_offset", "id", "year", "month", "day"
    )


def duplicate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Station-days delivered more than once, and whether their values disagree."""
    return R.duplicate_days(_valid(spark, tables))


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines per number of days between reading date and arrival."""
    return R.lateness_profile(_valid(spark, tables))


def station_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Per station: first and last reading date, lines and latest arrival."""
    return R.first_last_seen(_valid(spark, tables))


def top_stations_by_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The ten stations sending the most valid lines."""
    return R.top_stations(_valid(spark, tables), 10)


def approx_distinct_stations_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct stations per reading year."""
    return R.approx_distinct_stations(_valid(spark, tables))


def approx_value_quantiles_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of valid values per calendar month."""
    return R.approx_month_quantiles(_valid(spark, tables))


def corrected_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each re-sent correction with the latest earlier delivery of its station-day."""
    return pair_corrections(_valid(spark, tables), F.col("source_file").startswith("corrections/"))


def sigma_clip_station_month(spark: SparkSession, tables: str) -> DataFrame:
    """Robust mean and spread per station and calendar month after iterative 3-sigma clipping."""
    return sigma_clip(_valid(spark, tables), ["id", "month"], "value", k=3.0)


def flag_anomalous_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Valid feed readings far outside their station's normal range for that month."""
    return flag_anomalies(_valid(spark, tables), feed.loaded(spark, tables))


def monthly_temperature_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """How much warmer or colder each loaded station-month was than the station's 1991 to 2020 normal."""
    return monthly_anomalies(feed.loaded(spark, tables))


def station_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of days on which a station sent nothing valid, to ask its operator about."""
    return missing_days(_valid(spark, tables))
