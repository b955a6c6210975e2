"""Run the streaming jobs by replaying archived lines as files over several micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.folders import replay_as_text
from tallyline.sources.archive import Archive
from tallyline.sources.layouts import MOVIES, RATINGS, TRIPS, VIDEOS, Layout
from tallyline.sources.text import read_lines, stream_lines
from tallyline.streaming import (
    joined_ratings,
    ratings,
    sessions,
    top_movies,
    totals,
    videos,
)
from tallyline.workspace import new_scratch_folder

N_BATCHES = 3


def stream_genre_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Update genre counts incrementally as movie files arrive."""
    lines, job_dir = _replay_text_stream(spark, archive_dir, MOVIES)
    return totals.keep_genre_counts(lines, job_dir).catch_up()


def stream_base_weekday_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Update totals per base and weekday incrementally as trip files arrive."""
    lines, job_dir = _replay_text_stream(spark, archive_dir, TRIPS)
    return totals.keep_weekday_totals(lines, job_dir).catch_up()


def stream_top_fantasy_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Update the 100 top-rated Fantasy movies as ratings arrive."""
    lines, job_dir = _replay_text_stream(spark, archive_dir, RATINGS)
    movies = Archive(spark, archive_dir).movies()
    return top_movies.keep_top_movies(lines, job_dir, movies).catch_up()


def stream_top_video_categories(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Update the 10 top-rated video categories as video files arrive."""
    lines, job_dir = _replay_text_stream(spark, archive_dir, VIDEOS)
    return totals.keep_top_categories(lines, job_dir).catch_up()


def stream_current_category_means(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Update category means over each video's latest snapshot as new snapshots arrive."""
    lines, job_dir = _replay_parquet_stream(spark, archive_dir, VIDEOS)
    return videos.keep_current_category_means(lines, job_dir).catch_up()


def stream_distinct_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate the rating stream so that each record appears exactly once."""
    lines, job_dir = _replay_text_stream(spark, archive_dir, RATINGS)
    return ratings.keep_distinct_ratings(lines, job_dir).catch_up()


def stream_daily_genre_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the streaming rating count and mean per day and genre, dropping very late data."""
    lines, job_dir = _replay_text_stream(spark, archive_dir, RATINGS)
    movies = Archive(spark, archive_dir).movies()
    return ratings.keep_daily_genre_ratings(lines, job_dir, movies).catch_up()


def stream_rating_sessions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sessionize the rating stream by user."""
    lines, job_dir = _replay_text_stream(spark, archive_dir, RATINGS)
    return sessions.keep_rating_sessions(lines, job_dir).catch_up()


def stream_ratings_with_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """As-of join incoming ratings to movies, buffering unmatched ones until their movie arrives."""
    lines, job_dir = _replay_parquet_stream(spark, archive_dir, RATINGS)
    movie_lines, _ = _replay_parquet_stream(spark, archive_dir, MOVIES)
    return joined_ratings.keep_ratings_with_movies(
        lines, job_dir, movie_lines
    ).catch_up()


def _replay_parquet_stream(
    spark: SparkSession, archive_dir: str, layout: Layout
) -> tuple[DataFrame, str]:
    """Like `_replay_text_stream`, but use Parquet files, for jobs that depend on line ids."""
    scratch_dir = new_scratch_folder(spark, "stream")
    staging = Archive(spark, f"{scratch_dir}/inbox")
    archived = Archive(spark, archive_dir).lines(layout)
    archived.write.partitionBy("delivered_on").parquet(staging.path(layout.table))
    return (
        staging.stream(layout, _files_per_batch(staging.lines(layout))),
        f"{scratch_dir}/job",
    )


def _replay_text_stream(
    spark: SparkSession, archive_dir: str, layout: Layout
) -> tuple[DataFrame, str]:
    """Stage an archived input as text files; return its line stream and a new job directory."""
    scratch_dir = new_scratch_folder(spark, "stream")
    input_dir = f"{scratch_dir}/inbox"
    replay_as_text(
        Archive(spark, archive_dir).lines(layout), input_dir, by_delivery=True
    )
    lines = stream_lines(
        spark, input_dir, _files_per_batch(read_lines(spark, input_dir))
    )
    return lines, f"{scratch_dir}/job"


def _files_per_batch(lines: DataFrame) -> int:
    return max(math.ceil(len(lines.inputFiles()) / N_BATCHES), 1)
