"""Analytics and ML queries over the archived trip log."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.defaults import FORECAST_START
from tallyline.plans.trips import clusters, days, forecast, totals
from tallyline.sources.archive import Archive


def trip_date_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how each date string is parsed, and which ones roll over or fail to parse."""
    return totals.trip_date_audit(Archive(spark, archive_dir).trips())


def trip_subtotals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate trips and vehicles by base and month, with subtotals."""
    return totals.trip_subtotals(Archive(spark, archive_dir).trips())


def base_weekday_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank each base's weekdays by mean daily trips."""
    return days.base_weekday_profile(Archive(spark, archive_dir).trips())


def base_weekly_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the weekly trip trend per base, with a rolling four-week total."""
    return days.base_weekly_trend(Archive(spark, archive_dir).trips())


def base_reporting_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the date ranges for which a base reported no data."""
    return days.base_reporting_gaps(Archive(spark, archive_dir).trips())


def unusual_trip_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the days on which a base's trip count is an outlier for that weekday."""
    return days.unusual_trip_days(Archive(spark, archive_dir).trips())


def forecast_base_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Forecast four weeks of daily trips for each active base."""
    return forecast.forecast_base_trips(
        Archive(spark, archive_dir).trips(), FORECAST_START
    )


def cluster_bases_by_weekday(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group the bases into four clusters by weekday trip profile."""
    return clusters.cluster_bases_by_weekday(Archive(spark, archive_dir).trips())


def overcounted_weekday_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure how much duplicate and restated days inflate each base's weekday totals."""
    return days.overcounted_weekday_trips(Archive(spark, archive_dir).trips())
