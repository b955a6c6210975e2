"""Video rankings and trends based on the latest snapshot of each video."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    desc_nulls_last,
    lag,
    struct,
    zeroifnull,
)

from tallyline.functions.numbers import finite_mean, weighted_mean
from tallyline.operators.ranking import (
    latest_per_key,
    top_k_position,
    top_k,
    top_k_per_group,
)


def get_latest_videos(videos: DataFrame, *columns: str) -> DataFrame:
    """Return `video_id` and the given columns from each video's latest record."""
    return latest_per_key(videos, ["video_id"], columns)


def top_videos_per_category(videos: DataFrame, k: int = 10) -> DataFrame:
    """Return the k top-rated videos per category, breaking ties by most views, then lowest id."""
    latest = get_latest_videos(videos, "category", "rating", "views")
    order = [desc("rating"), desc_nulls_last("views"), "video_id"]
    return top_k_per_group(latest, ["category"], order, k).select(
        "category", "video_id", "place", "rating", "views"
    )


def top_uploaders(videos: DataFrame, k: int = 100) -> DataFrame:
    """Return the top k uploaders by views, with their mean rating and most frequent category."""
    uploaders = (
        get_latest_videos(videos, "uploader", "category", "rating", "views")
        .groupBy("uploader", "category")
        .agg(
            count("*").alias("n"),
            F.sum(zeroifnull("views")).alias("views"),
            finite_mean(col("rating")).alias("mean"),
        )
        .groupBy("uploader")
        .agg(
            F.sum("n").alias("n_videos"),
            F.sum("views").alias("total_views"),
            weighted_mean(col("mean"), col("n")).alias("avg_rating"),
            F.min(struct(-col("n"), "category"))["category"].alias("main_category"),
        )
    )
    order = [desc("total_views"), "uploader"]
    return top_k(uploaders, order, k).select(
        "uploader",
        top_k_position(order).alias("place"),
        "n_videos",
        "total_views",
        "avg_rating",
        "main_category",
    )


def video_view_growth(videos: DataFrame) -> DataFrame:
    """Compute each video's view growth between consecutive deliveries that include it."""
    with_views = videos.filter("views IS NOT NULL")
    snapshots = latest_per_key(with_views, ["video_id", "delivered_on"], ["views"])
    video_window = Window.partitionBy("video_id").orderBy("delivered_on")
    n_days = date_diff("delivered_on", "previous_delivered_on")
    return (
        snapshots.select(
            "video_id",
            "delivered_on",
            lag("delivered_on").over(video_window).alias("previous_delivered_on"),
            (col("views") - lag("views").over(video_window)).alias("views_gained"),
        )
        .filter("previous_delivered_on IS NOT NULL")
        .withColumn("views_per_day", col("views_gained") / n_days)
    )
