"""Analytics and ML queries over the archived video snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.defaults import TRAINING_CUTOFF
from tallyline.plans.videos import categories, classify, latest, links
from tallyline.sources.archive import Archive


def category_rating_means(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the mean rating per category, with and without unrated videos (rating 0)."""
    return categories.category_rating_means(Archive(spark, archive_dir).videos())


def approx_category_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute approximate medians and upper quantiles of ratings and views per category."""
    return categories.approx_category_quantiles(Archive(spark, archive_dir).videos())


def top_videos_per_category(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ten highest-rated videos per category, using each video's latest snapshot."""
    return latest.top_videos_per_category(Archive(spark, archive_dir).videos())


def top_uploaders(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top 100 uploaders by views."""
    return latest.top_uploaders(Archive(spark, archive_dir).videos())


def video_view_growth(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each video's view growth between the deliveries in which it appears."""
    return latest.video_view_growth(Archive(spark, archive_dir).videos())


def related_video_rank(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score each video by its inbound-link centrality in the related-video graph."""
    return links.related_video_rank(Archive(spark, archive_dir).videos())


def related_video_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the connected components of the related-video graph."""
    return links.related_video_groups(Archive(spark, archive_dir).videos())


def predict_video_category(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Predict categories for new videos and for videos with a blank category."""
    return classify.predict_video_category(
        Archive(spark, archive_dir).videos(), TRAINING_CUTOFF
    )
