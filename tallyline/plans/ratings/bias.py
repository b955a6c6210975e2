"""Baseline predictor that models a rating as global mean + movie bias + user bias."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, least, lit

from tallyline.operators.joins import Lookup
from tallyline.plans.ratings.blocks import RatingBlocks
from tallyline.plans.ratings.totals import STARS, given
from tallyline.workspace import checkpoint, checkpoint_and_measure


@dataclass(frozen=True)
class BiasModel:
    """A fitted model: the global mean, and movie and user lookups of `offset` and `n_ratings`."""

    mean: float
    movies: Lookup
    users: Lookup


def fit_offsets(ratings: DataFrame, passes: int, damping: float) -> BiasModel:
    """Fit movie and user offsets (biases) by alternating least squares, starting from 0.

    `damping` acts as that many extra ratings at offset 0, which regularizes movies and users with
    few ratings. Each pass shuffles only the offsets, not the ratings.
    """
    if passes < 1:
        raise ValueError(f"passes must be at least 1, not {passes}")
    training, metrics = checkpoint_and_measure(
        given(ratings).select("user_id", "movie_id", "rating"),
        mean=avg("rating"),
        n_lines=expr("count(*)"),
    )
    mean = metrics["mean"] or 0.0
    with RatingBlocks(training, metrics["n_lines"], mean, damping) as blocks:
        residual_sums = blocks.first_sums
        for _ in range(passes - 1):
            residual_sums = blocks.movie_sums(blocks.movie_offsets(residual_sums))
        residual_sums = checkpoint(residual_sums)
        user_offsets = blocks.users(blocks.movie_offsets(residual_sums))
        return BiasModel(
            mean, Lookup(blocks.movies(residual_sums)), Lookup(user_offsets)
        )


def bias_adjusted_movie_ratings(
    ratings: DataFrame, passes: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return each movie's rating, adjusted for the bias of the users who rated it."""
    model = fit_offsets(ratings, passes, damping)
    adjusted = col("offset") + model.mean
    return model.movies.rows.select(
        "movie_id", "n_ratings", adjusted.alias("adjusted_rating")
    )


def predict_ratings(
    ratings: DataFrame, cutoff: date, passes: int = 2, damping: float = 3.0
) -> DataFrame:
    """Train on ratings delivered before the cutoff and predict the rest on a 1 to 5 scale.

    Users and movies not seen in training get offset 0. Training ratings are clamped to the scale
    so that a single extreme outlier cannot distort the model.
    """
    is_training = col("delivered_on") < lit(cutoff)
    training = (
        given(ratings).filter(is_training).withColumn("rating", _clamp_rating("rating"))
    )
    model = fit_offsets(training, passes, damping)
    holdout = (
        given(ratings)
        .filter(~is_training)
        .select("line_id", "user_id", "movie_id", "rating")
    )
    predictions = holdout.withColumn("prediction", lit(model.mean))
    for join_key, offsets in (("movie_id", model.movies), ("user_id", model.users)):
        predictions = offsets.attach(predictions, join_key, "left").selectExpr(
            *holdout.columns, "prediction + zeroifnull(offset) AS prediction"
        )
    return predictions.withColumn("prediction", _clamp_rating("prediction"))


def _clamp_rating(column: str) -> Column:
    return least(greatest(column, lit(STARS[0])), lit(STARS[-1]))
