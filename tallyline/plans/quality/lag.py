"""Delivery lag metrics for ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, when

from tallyline.defaults import MAX_DAYS_LATE
from tallyline.functions.dates import utc_date
from tallyline.plans.ratings.totals import given


def rating_delivery_lag(
    ratings: DataFrame, max_days_late: int = MAX_DAYS_LATE
) -> DataFrame:
    """Compute lag percentiles in days and the count of ratings over `max_days_late`, per delivery.

    This shows how much data a lateness threshold would drop. The percentiles are exact, computed
    from a histogram with one row per lag value.
    """
    delivery_window = Window.partitionBy("delivered_on")
    lag_days, n = col("days"), col("n")

    def compute_percentile(percent: int) -> Column:
        return F.min(when(100 * col("n_up_to") >= percent * col("n_ratings"), lag_days))

    return (
        given(ratings)
        .groupBy(
            "delivered_on",
            date_diff("delivered_on", utc_date("rated_at")).alias("days"),
        )
        .agg(count("*").alias("n"))
        .filter(lag_days.isNotNull())
        .withColumn("n_up_to", F.sum(n).over(delivery_window.orderBy(lag_days)))
        .withColumn("n_ratings", F.sum(n).over(delivery_window))
        .groupBy("delivered_on", "n_ratings")
        .agg(
            compute_percentile(50).alias("p50_days"),
            compute_percentile(99).alias("p99_days"),
            F.sum(when(lag_days > max_days_late, n).otherwise(0)).alias("n_too_late"),
        )
    )
