"""Predict video categories with a naive Bayes classifier.

A category's score starts from its prior (its share of the training videos). It increases with the
category's counts for the video's length bucket and uploader, and with each linked video in it.

Among categories with no link evidence, only the top-scoring one for the uploader and length can be
predicted, and it is computed once per (uploader, length) pair. Each video is therefore scored
against a few candidates instead of every category, and the argmax is still exact.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    struct,
)

from tallyline.functions.numbers import round_mean
from tallyline.operators.joins import Lookup, lookup_join
from tallyline.plans.videos.latest import get_latest_videos
from tallyline.workspace import checkpoint

# Smoothing pseudocounts for each feature, distributed across categories according to their priors.
UPLOADER_SMOOTHING = 0.5
LENGTH_SMOOTHING = 20.0
LINK_SMOOTHING = 0.7

_FEATURE_COLUMNS = ["uploader", "length"]
_UNKNOWN_LENGTH = -1


def predict_video_category(videos: DataFrame, cutoff: date) -> DataFrame:
    """Return a `predicted_category` for videos that are unlabeled or last seen on or after `cutoff`.

    All other videos form the training set. If it is empty, predictions are null.
    """
    is_training = (col("category") != "") & (col("delivered_on") < lit(cutoff))
    length_bucket = coalesce(floor(2 * log1p("seconds")), lit(_UNKNOWN_LENGTH))
    latest = checkpoint(
        get_latest_videos(
            videos, "delivered_on", "category", "uploader", "seconds", "related"
        )
        .withColumns({"is_training": is_training, "length": length_bucket})
        .drop("delivered_on", "seconds")
    )
    training = latest.filter("is_training")
    to_predict = latest.filter("NOT is_training")
    unlabeled = to_predict.drop("category")
    counts = _CategoryCounts(training)

    best_by_features = counts.best_for(unlabeled.select(*_FEATURE_COLUMNS).distinct())
    columns = ["video_id", *_FEATURE_COLUMNS, "category"]
    candidates = checkpoint(
        lookup_join(unlabeled, best_by_features, _FEATURE_COLUMNS)
        .select(*columns, lit(0).alias("n_links"))
        .union(_linked_categories(unlabeled, training).select(*columns, lit(1)))
        .groupBy(*columns)
        .agg(F.sum("n_links").alias("n_links"))
    )
    link_score = col("n_links") * log1p(1 / LINK_SMOOTHING / col("share"))
    scored = counts.score(candidates).withColumn("score", col("score") + link_score)
    predictions = _select_best_category(scored, ["video_id"]).withColumnRenamed(
        "category", "predicted_category"
    )
    return to_predict.select("video_id", "category").join(
        predictions, "video_id", "left"
    )


class _CategoryCounts:
    """Category frequencies in the training set: overall, by length bucket and by uploader."""

    def __init__(self, training: DataFrame):
        def build_count_lookup(name: str, divisor: float, *keys: str) -> Lookup:
            weight = (count("*") / divisor).alias(name)
            return Lookup(training.groupBy(*keys, "category").agg(weight))

        self.shares = build_count_lookup("share", training.count())
        self.by_length = build_count_lookup("at_length", LENGTH_SMOOTHING, "length")
        self.by_uploader = build_count_lookup(
            "at_uploader", UPLOADER_SMOOTHING, "uploader"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `share` and `score` to a DataFrame with `uploader`, `length` and `category`."""
        df = self.shares.attach(df, "category")
        df = self.by_length.attach(df, ["length", "category"], "left")
        df = self.by_uploader.attach(df, ["uploader", "category"], "left")
        score = (
            "ln(share + zeroifnull(at_length)) + log1p(zeroifnull(at_uploader) / share)"
        )
        return df.withColumn("score", expr(score))

    def best_for(self, features: DataFrame) -> DataFrame:
        """Return the top-scoring `category` for each uploader and length bucket.

        The only possible candidates are the uploader's own categories, the most likely category
        for the length bucket, and the most frequent category overall.
        """
        priors = self.shares.rows
        length_weights = self.shares.attach(self.by_length.rows, "category")
        best_by_length = _select_best_category(
            length_weights.withColumn("score", expr("share + at_length")), ["length"]
        )
        most_frequent = _select_best_category(
            priors.withColumnRenamed("share", "score"), []
        ).scalar()
        default_candidates = lookup_join(
            features, best_by_length, "length", "left"
        ).select(*_FEATURE_COLUMNS, explode(array("category", most_frequent)))
        uploader_candidates = self.by_uploader.attach(features, "uploader").select(
            *_FEATURE_COLUMNS, "category"
        )
        return _select_best_category(
            self.score(checkpoint(uploader_candidates.union(default_candidates))),
            _FEATURE_COLUMNS,
        )


def _select_best_category(scored: DataFrame, keys: list[str]) -> DataFrame:
    best_category = F.min(struct(-round_mean(col("score")), "category"))["category"]
    return scored.groupBy(*keys).agg(best_category.alias("category"))


def _linked_categories(unlabeled: DataFrame, training: DataFrame) -> DataFrame:
    """Pair each video with the category of every training video it links to or is linked from."""
    neighbor = explode(array_distinct("related"))
    outgoing = lookup_join(
        unlabeled.select("video_id", *_FEATURE_COLUMNS, neighbor.alias("neighbor")),
        training.selectExpr("video_id AS neighbor", "category"),
        "neighbor",
    )
    incoming = lookup_join(
        training.select(neighbor.alias("video_id"), "category"),
        unlabeled.select("video_id", *_FEATURE_COLUMNS),
        "video_id",
    )
    return outgoing.drop("neighbor").unionByName(incoming)
