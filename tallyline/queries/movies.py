"""Analyses of the archived movie catalog and its ratings."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.defaults import GENRE
from tallyline.plans.movies import catalog, duplicates, genres, matching, rankings
from tallyline.sources.archive import Archive


def movie_genre_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Explode each movie record into one row per genre."""
    return genres.movie_genre_rows(Archive(spark, archive_dir).movies())


def genre_pair_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs."""
    return genres.genre_pair_counts(Archive(spark, archive_dir).movies())


def genre_rating_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize each genre's movie count, rating count, audience size and mean rating."""
    archive = Archive(spark, archive_dir)
    return genres.genre_rating_summary(archive.movies(), archive.ratings())


def genre_decade_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate movies and ratings by genre and release decade, with subtotals."""
    archive = Archive(spark, archive_dir)
    return genres.genre_decade_totals(archive.movies(), archive.ratings())


def fantasy_movies_with_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join Fantasy movies to their ratings, keeping unrated movies."""
    archive = Archive(spark, archive_dir)
    return matching.genre_movies_with_ratings(
        archive.movies(), archive.ratings(), GENRE
    )


def orphan_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find rated movie ids that are missing from the catalog."""
    archive = Archive(spark, archive_dir)
    return matching.orphan_ratings(archive.movies(), archive.ratings())


def movie_rating_means(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the rating count and mean for every movie in the catalog."""
    archive = Archive(spark, archive_dir)
    return rankings.movie_rating_means(archive.movies(), archive.ratings())


def top_movies_per_genre(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the 10 top-rated movies per genre, among those with at least five ratings."""
    archive = Archive(spark, archive_dir)
    return rankings.top_movies_per_genre(archive.movies(), archive.ratings())


def weighted_movie_ranking(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank all movies by a weighted mean that adjusts for low rating counts."""
    archive = Archive(spark, archive_dir)
    return rankings.weighted_movie_ranking(archive.movies(), archive.ratings())


def monthly_movie_chart(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the 10 most-rated movies per month, with their rank in the previous month."""
    archive = Archive(spark, archive_dir)
    return rankings.monthly_movie_chart(archive.movies(), archive.ratings())


def match_duplicate_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find movies listed under two ids by exact or fuzzy title matching."""
    return duplicates.match_duplicate_movies(Archive(spark, archive_dir).movies())


def conflicting_movie_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find movies whose records have conflicting titles or genres."""
    return catalog.conflicting_movie_lines(Archive(spark, archive_dir).movies())
