"""Forecast each base's daily trips as its recent level times a weekday seasonal factor.

Both components are medians, which makes them robust to spikes, outages and data entry errors.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    date_diff,
    explode,
    lit,
    map_from_entries,
    median,
    percentile,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyline.functions.dates import weekday_index
from tallyline.plans.trips.days import get_latest_trip_days
from tallyline.workspace import checkpoint

# Seasonality is fit on one year, with each day normalized by the median of its four-week period.
SEASONALITY_DAYS = 364
PERIOD_DAYS = 28
# The level is estimated from the last two weeks, or from the last period if they are too sparse.
LEVEL_DAYS = 14
MIN_LEVEL_DAYS = 7


def forecast_base_trips(trips: DataFrame, start: date, n_days: int = 28) -> DataFrame:
    """Return a `forecast` for `n_days` from `start` for bases that reported in the prior 28 days.

    The model uses only dates before `start`. The `trips` column holds the actual value, if any.
    """
    daily_trips = checkpoint(
        get_latest_trip_days(trips)
        .withColumn("days_ago", date_diff(lit(start), "trip_date"))
        .filter(col("days_ago").between(1 - n_days, SEASONALITY_DAYS))
        .select("base", "trip_date", "trips", "days_ago")
    )
    horizon = sequence(lit(start), lit(start + timedelta(days=n_days - 1)))
    seasonal_factor = try_element_at("rhythm", weekday_index("trip_date"))
    forecast = col("level") * coalesce(seasonal_factor, lit(1.0))
    return (
        _fit_seasonal_model(daily_trips.filter("days_ago > 0"))
        .withColumn("trip_date", explode(horizon))
        .join(daily_trips.filter("days_ago <= 0"), ["base", "trip_date"], "left")
        .select("base", "trip_date", "trips", forecast.alias("forecast"))
    )


def _fit_seasonal_model(history: DataFrame) -> DataFrame:
    """Fit `level` and `rhythm` (a map of weekday to seasonal factor) for each active `base`."""
    days_ago = col("days_ago")
    valid_trips = when(col("trips") > 0, col("trips"))
    period_window = Window.partitionBy("base", ceil(days_ago / PERIOD_DAYS))
    weekday_window = Window.partitionBy("base", "weekday")
    deseasonalized = valid_trips / col("factor")
    recent_values = when(days_ago <= LEVEL_DAYS, deseasonalized)
    level = when(
        count(recent_values) >= MIN_LEVEL_DAYS, median(recent_values)
    ).otherwise(median(when(days_ago <= PERIOD_DAYS, deseasonalized)))
    return (
        # Each base has at most a year of rows, and all steps below reuse this single shuffle.
        history.repartition("base")
        .withColumn("weekday", weekday_index("trip_date"))
        .withColumn(
            "relative", valid_trips / percentile(valid_trips, 0.5).over(period_window)
        )
        .withColumn("factor", percentile("relative", 0.5).over(weekday_window))
        .groupBy("base")
        .agg(
            zeroifnull(level).alias("level"),
            map_from_entries(collect_set(struct("weekday", "factor"))).alias("rhythm"),
            F.min(days_ago).alias("idle_days"),
        )
        .filter(col("idle_days") <= PERIOD_DAYS)
    )
