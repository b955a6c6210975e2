"""Streaming category means, where a video's latest record replaces its rating and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyline.functions.numbers import weighted_mean
from tallyline.operators.joins import make_key_filter
from tallyline.plans.videos.latest import get_latest_videos
from tallyline.sinks.tables import MergedTable, StoredTable, net_weights
from tallyline.sources.layouts import VIDEOS
from tallyline.streaming.job import StreamJob, is_batch_pending
from tallyline.workspace import checkpoint


def keep_current_category_means(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain each video's latest record in `videos` and the category means in `result`.

    The lines need a `line_id`, which archive streams provide. Each batch reads only its own videos
    and applies deltas to `counts`, the number of videos per category and rating. Means are derived
    from those counts: subtracting a replaced rating from a sum of doubles would leave rounding error.
    """
    spark = lines.sparkSession
    videos = MergedTable(
        spark,
        f"{folder}/videos",
        "video_id string, category string, rating double, line_id bigint",
        lambda df: get_latest_videos(df, "category", "rating", "line_id"),
    )
    counts = MergedTable(
        spark,
        f"{folder}/counts",
        "category string, rating double, weight bigint",
        net_weights,
    )
    means = StoredTable(
        spark, f"{folder}/result", "category string, n_videos bigint, avg_rating double"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(videos.combine(batch_df))
        # Update the counts first, since they need the pre-batch state of the videos table.
        if is_batch_pending(counts, batch_id):
            previous_df = checkpoint(
                videos.read_some(make_key_filter(incoming_df, "video_id"))
            )
            merged_df = videos.combine(previous_df.union(incoming_df))
            deltas_df = merged_df.selectExpr("*", "1L AS weight").union(
                previous_df.selectExpr("*", "-1L")
            )
            counts.merge(deltas_df, batch_id=batch_id)
        if is_batch_pending(videos, batch_id):
            videos.append(incoming_df, batch_id=batch_id)
        avg_rating = weighted_mean(col("rating"), col("weight")).alias("avg_rating")
        means_df = (
            counts.read()
            .groupBy("category")
            .agg(F.sum("weight").alias("n_videos"), avg_rating)
        )
        means.replace(means_df, batch_id=batch_id)

    records_df = VIDEOS.valid(lines).select("video_id", "category", "rating", "line_id")
    return StreamJob(records_df, process_batch, means.read, folder)
