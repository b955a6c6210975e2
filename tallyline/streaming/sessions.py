"""Incremental sessionization of ratings. Arbitrarily late lines can extend or merge sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tallyline.functions.dates import month_number
from tallyline.operators.joins import make_key_filter
from tallyline.plans.ratings.sessions import (
    MAX_GAP_SECONDS,
    build_partial_sessions,
    merge_partial_sessions,
)
from tallyline.plans.ratings.totals import mean_rating
from tallyline.sinks.tables import MergedTable, net_weights
from tallyline.sources.layouts import RATINGS
from tallyline.streaming.job import StreamJob, is_batch_pending
from tallyline.workspace import checkpoint, checkpoint_and_measure

SESSION_SCHEMA = (
    "user_id int, started_at timestamp, ended_at timestamp, n_lines bigint, n_ratings bigint, "
    "rating_sum bigint, weight bigint"
)
# Partition for the few sessions that cross a month boundary.
_CROSS_MONTH_PARTITION = 0


def keep_rating_sessions(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain every user's sessions, including open ones, in the `result` table.

    Each batch reads only its own users' sessions, from the months within the session gap of one of
    its lines and from the cross-month partition. It writes the new sessions and retracts the ones
    they replace by writing a copy with weight -1.
    """
    start_month = month_number("started_at")
    end_month = month_number("ended_at")
    partition = when(start_month == end_month, start_month).otherwise(
        _CROSS_MONTH_PARTITION
    )
    table = MergedTable(
        lines.sparkSession, f"{folder}/result", SESSION_SCHEMA, net_weights, partition
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(table, batch_id):
            return
        partial_sessions_df, metrics = checkpoint_and_measure(
            build_partial_sessions(batch_df),
            before=_distinct_months("started_at", -MAX_GAP_SECONDS),
            after=_distinct_months("ended_at", MAX_GAP_SECONDS),
        )
        affected_partitions = {
            _CROSS_MONTH_PARTITION,
            *metrics["before"],
            *metrics["after"],
        }
        stored_df = table.read_some(
            make_key_filter(partial_sessions_df, "user_id"), affected_partitions
        )
        previous_df = checkpoint(stored_df.drop("weight"))
        merged_df = merge_partial_sessions(
            previous_df.unionByName(partial_sessions_df)
        ).withColumn("weight", lit(1))
        table.merge(
            merged_df.unionByName(previous_df.withColumn("weight", lit(-1))),
            batch_id=batch_id,
        )

    def read_result() -> DataFrame:
        return table.read().select(
            "user_id", "started_at", "ended_at", "n_lines", mean_rating()
        )

    ratings_df = RATINGS.valid(lines).select("user_id", "rated_at", "rating")
    return StreamJob(ratings_df, process_batch, read_result, folder)


def _distinct_months(time_column: str, offset_seconds: int) -> Column:
    """Collect the distinct months of an offset timestamp: under 4,000 for 10-digit epoch seconds."""
    return collect_set(
        month_number(timestamp_seconds(unix_seconds(time_column) + offset_seconds))
    )
