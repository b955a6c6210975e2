"""Analyses and models of the archived ratings."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.defaults import GENRE, TOP_MOVIES, TRAINING_CUTOFF
from tallyline.plans.quality import lag
from tallyline.plans.ratings import (
    audience,
    bias,
    campaigns,
    copies,
    overlap,
    recommend,
    totals,
)
from tallyline.sources.archive import Archive


def movie_rating_spread(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each movie's rating distribution: star counts, median and standard deviation."""
    return totals.movie_rating_spread(Archive(spark, archive_dir).ratings())


def movie_running_mean(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each movie's running mean after every rating."""
    return totals.movie_running_mean(Archive(spark, archive_dir).ratings())


def approx_most_rated_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find movies with at least 0.1% of all ratings, with approximate counts."""
    return totals.approx_most_rated_movies(Archive(spark, archive_dir).ratings())


def user_favorite_genres(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each user's most-rated genre and how highly they rate it."""
    archive = Archive(spark, archive_dir)
    return audience.user_favorite_genres(archive.movies(), archive.ratings())


def approx_genre_audience(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct raters per genre."""
    archive = Archive(spark, archive_dir)
    return audience.approx_genre_audience(archive.movies(), archive.ratings())


def similar_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the 10 most similar movies for each movie, by audience overlap."""
    return overlap.similar_movies(Archive(spark, archive_dir).ratings())


def approx_similar_raters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find pairs of accounts that rated nearly identical sets of movies."""
    return copies.approx_similar_raters(Archive(spark, archive_dir).ratings())


def detect_rating_campaigns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect groups of accounts that inflate or deflate the same movies' ratings in bursts."""
    return campaigns.detect_campaign_bursts(Archive(spark, archive_dir).ratings())


def bias_adjusted_movie_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute movie ratings adjusted for user bias."""
    return bias.bias_adjusted_movie_ratings(Archive(spark, archive_dir).ratings())


def predict_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Predict ratings in later deliveries with a model trained on earlier ones."""
    return bias.predict_ratings(Archive(spark, archive_dir).ratings(), TRAINING_CUTOFF)


def recommend_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recommend 10 movies per user, excluding those they have already rated."""
    archive = Archive(spark, archive_dir)
    return recommend.recommend_movies(
        archive.movies(), archive.ratings(), TRAINING_CUTOFF
    )


def top_fantasy_movies_without_campaigns(
    spark: SparkSession, archive_dir: str
) -> DataFrame:
    """Return the 100 top-rated Fantasy movies, excluding ratings from detected campaigns."""
    archive = Archive(spark, archive_dir)
    return campaigns.top_movies_without_campaigns(
        archive.movies(), archive.ratings(), GENRE, TOP_MOVIES
    )


def rating_delivery_lag(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure the arrival lag, in days, of the ratings in each delivery."""
    return lag.rating_delivery_lag(Archive(spark, archive_dir).ratings())


def user_cohort_retention(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute monthly user retention, with cohorts defined by month of first rating."""
    return audience.user_cohort_retention(Archive(spark, archive_dir).ratings())
