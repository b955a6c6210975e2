"""Streaming versions of three reports. All tolerate arbitrarily late, empty and malformed lines.

Each function takes a stream of lines and the job's folder, and maintains the `result` table there.

Per-base totals grow with the data and are kept in Spark's state store. Genres and categories have
low cardinality, so their totals are kept in a small table instead: a state store would write files
for each of the session's shuffle partitions in every batch, however little state it holds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyline.defaults import TOP_CATEGORIES
from tallyline.operators.ranking import check_k, latest_per_key
from tallyline.plans.movies.genres import genre_counts
from tallyline.plans.trips.totals import base_weekday_totals
from tallyline.plans.videos.categories import (
    category_means,
    merge_category_means,
    top_categories,
)
from tallyline.sinks.tables import MergedTable, StoredTable
from tallyline.sources.layouts import MOVIES, TRIPS, VIDEOS
from tallyline.streaming.job import StreamJob, is_batch_pending


def keep_genre_counts(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain the count `n` per `genre` as movie files arrive."""
    table = StoredTable(
        lines.sparkSession, f"{folder}/result", "genre string, n bigint"
    )

    def process_batch(movies_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            counts_df = table.read().union(genre_counts(movies_df))
            table.replace(
                counts_df.groupBy("genre").agg(F.sum("n").alias("n")), batch_id=batch_id
            )

    return StreamJob(
        MOVIES.valid(lines).select("genres"), process_batch, table.read, folder
    )


def keep_weekday_totals(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain totals per base and weekday, upserting only the rows that each batch changes."""
    keys = ["base", "weekday"]
    value_columns = ["trips", "active_vehicles", "batch_id"]
    table = MergedTable(
        lines.sparkSession,
        f"{folder}/result",
        "base string, weekday string, trips bigint, active_vehicles bigint, batch_id bigint",
        lambda df: latest_per_key(df, keys, value_columns, recency="batch_id"),
    )

    def upsert(changed_df: DataFrame, batch_id: int) -> None:
        # New totals overwrite old ones, so replaying a batch is idempotent.
        table.merge(changed_df.withColumn("batch_id", lit(batch_id)), batch_id=batch_id)

    totals_df = base_weekday_totals(TRIPS.valid(lines))
    return StreamJob(
        totals_df, upsert, lambda: table.read().drop("batch_id"), folder, "update"
    )


def keep_top_categories(
    lines: DataFrame, folder: str, k: int = TOP_CATEGORIES
) -> StreamJob:
    """Maintain the k highest-rated categories as video files arrive.

    The top k is recomputed from the `means` table, so a category that drops out can re-enter.
    """
    check_k(k)
    schema = "category string, n_lines bigint, avg_rating double"
    means = StoredTable(lines.sparkSession, f"{folder}/means", schema)
    result = StoredTable(lines.sparkSession, f"{folder}/result", schema)

    def process_batch(videos_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(means, batch_id):
            means.replace(
                merge_category_means(means.read(), category_means(videos_df)),
                batch_id=batch_id,
            )
        result.replace(top_categories(means.read(), k), batch_id=batch_id)

    return StreamJob(
        VIDEOS.valid(lines).select("category", "rating"),
        process_batch,
        result.read,
        folder,
    )
