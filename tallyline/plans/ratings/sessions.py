"""Sessionize each user's ratings by inactivity gap.

A partial session has the columns `user_id`, `started_at`, `ended_at`, `n_lines`, `n_ratings` and
`rating_sum`. Complete sessions share this schema, so stored sessions can be merged with new ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, unix_seconds, when

from tallyline.plans.ratings.totals import rating_total_aggregates

MAX_GAP_SECONDS = 1800


def build_partial_sessions(
    ratings: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Aggregate timestamped ratings into one partial session per user and `max_gap`-second bucket.

    The number of partial sessions per user is bounded by the time range, regardless of row count.
    """
    return (
        ratings.filter("rated_at IS NOT NULL")
        .groupBy("user_id", floor(unix_seconds("rated_at") / max_gap).alias("stretch"))
        .agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            count("*").alias("n_lines"),
            count("rating").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("stretch")
    )


def merge_partial_sessions(
    partials: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge each user's partial sessions. Only a gap over `max_gap` seconds starts a new one."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_seconds("started_at") - unix_seconds(previous_end)
    is_new_session = gap.isNull() | (gap > max_gap)
    return (
        partials.withColumn("opens_at", when(is_new_session, col("started_at")))
        .withColumn("started_at", F.max("opens_at").over(user_window))
        .groupBy("user_id", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_lines").alias("n_lines"),
            *rating_total_aggregates()
        )
    )
