"""Analyses of daily metrics per base, where the latest record for a date supersedes earlier ones.

Each analysis first deduplicates the log to one row per base and date. Window partitions are
therefore bounded by the number of dates, regardless of how many records a base has sent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    percentile,
    row_number,
    try_divide,
    unix_date,
)

from tallyline.functions.dates import week_start, weekday_index, weekday_label
from tallyline.operators.ranking import latest_per_key


def filter_valid_dates(trips: DataFrame) -> DataFrame:
    """Keep rows whose date was parsed successfully."""
    return trips.filter("trip_date IS NOT NULL")


def get_latest_trip_days(trips: DataFrame) -> DataFrame:
    """Return the latest `active_vehicles` and `trips` for each `base` and `trip_date`."""
    return latest_per_key(
        filter_valid_dates(trips), ["base", "trip_date"], ["active_vehicles", "trips"]
    )


def base_weekday_profile(trips: DataFrame) -> DataFrame:
    """Rank each base's weekdays by mean trips per reported day, and compute trips per vehicle."""
    rank_window = Window.partitionBy("base").orderBy(desc("avg_trips"), "weekday")
    return (
        get_latest_trip_days(trips)
        .groupBy("base", weekday_index("trip_date").alias("weekday"))
        .agg(
            count("*").alias("n_days"),
            (F.sum("trips") / count("*")).alias("avg_trips"),
            try_divide(F.sum("trips"), F.sum("active_vehicles")).alias(
                "trips_per_vehicle"
            ),
        )
        .withColumn("place", row_number().over(rank_window))
        .withColumn("weekday", weekday_label("weekday"))
    )


def base_weekly_trend(trips: DataFrame) -> DataFrame:
    """Compute weekly trips per base, the week-over-week change and a rolling four-week total.

    Both windows use calendar weeks, which start on Sunday.
    """
    base_window = Window.partitionBy("base").orderBy("day_no")
    previous_week_trips = F.sum("trips").over(base_window.rangeBetween(-7, -7))
    return (
        get_latest_trip_days(trips)
        .groupBy("base", week_start("trip_date").alias("week_start"))
        .agg(count("*").cast("int").alias("n_days"), F.sum("trips").alias("trips"))
        .withColumn("day_no", unix_date("week_start"))
        .withColumns(
            {
                "trips_change": col("trips") - previous_week_trips,
                "trips_four_weeks": F.sum("trips").over(
                    base_window.rangeBetween(-21, 0)
                ),
            }
        )
        .drop("day_no")
    )


def base_reporting_gaps(trips: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each base's reported dates."""
    previous_date = lag("trip_date").over(
        Window.partitionBy("base").orderBy("trip_date")
    )
    return (
        filter_valid_dates(trips)
        .select("base", "trip_date")
        .distinct()
        .withColumn("previous", previous_date)
        .selectExpr(
            "base",
            "date_add(previous, 1) AS gap_start",
            "date_sub(trip_date, 1) AS gap_end",
            "date_diff(trip_date, previous) - 1 AS n_days",
        )
        .filter("n_days > 0")
    )


def unusual_trip_days(
    trips: DataFrame, factor: float = 2.0, min_days: int = 5
) -> DataFrame:
    """Find outlier days whose trips differ from the base's weekday median by over `factor` times.

    A weekday is checked only if it has at least `min_days` reported dates and a positive median.
    """
    weekday_window = Window.partitionBy("base", "weekday")
    daily_trips = col("trips")
    median_trips = col("usual_trips")
    return (
        get_latest_trip_days(trips)
        .withColumn("weekday", weekday_index("trip_date"))
        .withColumns(
            {
                "usual_trips": percentile("trips", 0.5).over(weekday_window),
                "n_days": count("*").over(weekday_window),
            }
        )
        .filter((col("n_days") >= min_days) & (median_trips > 0))
        .filter(
            (daily_trips > median_trips * factor)
            | (daily_trips < median_trips / factor)
        )
        .select("base", "trip_date", "trips", "usual_trips")
    )


def overcounted_weekday_trips(trips: DataFrame) -> DataFrame:
    """Measure how much duplicate and restated records inflate the raw weekday totals.

    Returns one row per base and weekday that has a superseded record. `reported_trips` sums all
    records, `current_trips` sums each day's latest record, and `excess_trips` is the difference.
    """
    totals = [F.sum("trips").alias("reported"), count("*").alias("n_lines")]
    return (
        latest_per_key(
            filter_valid_dates(trips), ["base", "trip_date"], ["trips"], totals=totals
        )
        .groupBy("base", weekday_label(weekday_index("trip_date")).alias("weekday"))
        .agg(
            F.sum(col("n_lines") - 1).alias("n_superseded"),
            F.sum("reported").alias("reported_trips"),
            F.sum("trips").alias("current_trips"),
        )
        .filter("n_superseded > 0")
        .withColumn("excess_trips", col("reported_trips") - col("current_trips"))
    )
