"""Rerun the text reports on archived data.

Archived lines are staged as text files and processed by the same job as a new delivery, with
malformed lines quarantined.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyline.defaults import FALLBACK_DATE, TOP_CATEGORIES, TOP_MOVIES
from tallyline.jobs import reports
from tallyline.jobs.all_reports import write_all_reports
from tallyline.jobs.folders import replay_as_text
from tallyline.plans.movies.genres import genre_counts, reconcile_genre_counts
from tallyline.plans.trips.totals import base_weekday_totals, reconcile_weekday_totals
from tallyline.sources.archive import Archive
from tallyline.sources.layouts import (
    INPUTS,
    LOOSE_MOVIES,
    LOOSE_TRIPS,
    MOVIES,
    RATINGS,
    TRIPS,
    VIDEOS,
    Layout,
)
from tallyline.workspace import run_concurrently, new_scratch_folder


def genre_count_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write genre counts as a sorted, tab-separated report."""
    input_dir, output, quarantine = _stage_inputs(spark, archive_dir, MOVIES)
    return reports.write_genre_counts(spark, input_dir, output, quarantine)


def genre_count_loose_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write genre counts as bracketed pairs, parsing genres from the last field of any line."""
    input_dir, output, _ = _stage_inputs(spark, archive_dir, MOVIES)
    return reports.write_loose_genre_counts(spark, input_dir, output)


def base_weekday_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write trip and vehicle totals per base and weekday as a sorted report."""
    input_dir, output, quarantine = _stage_inputs(spark, archive_dir, TRIPS)
    return reports.write_weekday_totals(
        spark, input_dir, output, FALLBACK_DATE, quarantine
    )


def base_weekday_loose_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write weekday totals per base, ignoring extra fields and grouping bad dates separately."""
    input_dir, output, quarantine = _stage_inputs(spark, archive_dir, TRIPS)
    return reports.write_loose_weekday_totals(spark, input_dir, output, quarantine)


def top_fantasy_movies_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write the top 100 Fantasy movies by mean rating, in ascending order."""
    input_dir, output, quarantine = _stage_inputs(spark, archive_dir, MOVIES, RATINGS)
    return reports.write_top_movies(
        spark, input_dir, output, TOP_MOVIES, quarantine_path=quarantine
    )


def top_video_categories_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write the top 10 video categories by mean rating, in ascending order."""
    input_dir, output, quarantine = _stage_inputs(spark, archive_dir, VIDEOS)
    return reports.write_top_categories(
        spark, input_dir, output, TOP_CATEGORIES, quarantine
    )


def run_all_reports(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write all six reports in one restartable run and return their lines."""
    input_dir, output, _ = _stage_inputs(spark, archive_dir, *INPUTS)
    return write_all_reports(
        spark, input_dir, output, FALLBACK_DATE, TOP_MOVIES, TOP_CATEGORIES
    )


def reconcile_genre_reports(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return mismatches between the strict and loose genre counts."""
    archive = Archive(spark, archive_dir)
    loose = LOOSE_MOVIES.valid(archive.lines(MOVIES))
    return reconcile_genre_counts(genre_counts(archive.movies()), genre_counts(loose))


def reconcile_weekday_reports(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return mismatches between the strict and loose weekday totals."""
    archive = Archive(spark, archive_dir)
    strict = base_weekday_totals(archive.trips(), fallback_date=FALLBACK_DATE)
    loose = base_weekday_totals(LOOSE_TRIPS.valid(archive.lines(TRIPS)))
    return reconcile_weekday_totals(strict, loose)


def _stage_inputs(
    spark: SparkSession, archive_dir: str, *layouts: Layout
) -> tuple[str, str, str]:
    """Stage inputs in a new scratch directory and return the input, output and quarantine paths."""
    archive = Archive(spark, archive_dir)
    scratch_dir = new_scratch_folder(spark, "report")

    def stage_input(layout: Layout) -> None:
        replay_as_text(archive.lines(layout), f"{scratch_dir}/text/{layout.file_name}")

    run_concurrently(spark, *(partial(stage_input, layout) for layout in layouts))
    return f"{scratch_dir}/text", f"{scratch_dir}/output", f"{scratch_dir}/quarantine"
