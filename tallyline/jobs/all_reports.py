"""Resumable job that writes all six reports in one run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyline.defaults import TOP_CATEGORIES, TOP_MOVIES
from tallyline.jobs.reports import (
    write_genre_counts,
    write_loose_genre_counts,
    write_loose_weekday_totals,
    write_top_categories,
    write_top_movies,
    write_weekday_totals,
)
from tallyline.operators.ranking import check_k
from tallyline.operators.subtotals import union_tables
from tallyline.sinks.text import is_complete
from tallyline.sources.layouts import MOVIES, TRIPS, VIDEOS
from tallyline.workspace import run_concurrently


def write_all_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fallback_date: date | None = None,
    k_movies: int = TOP_MOVIES,
    k_categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Write all six reports, each to its own folder, keeping those that are already finished.

    The input is a directory, or a glob of directories, containing movies.dat, ratings.dat,
    trips.csv and videos.txt. Malformed lines are written to `<output_path>/quarantine/<report>`.
    Returns `report` and `report_line` for every line in the output files.

    A report is complete once its directory has a `_SUCCESS` marker, which its job writes last.
    Completed reports are skipped and all others are rerun, so new input requires a new output
    directory. Reports run concurrently, and a failure in one does not stop the others.
    """
    check_k(k_movies)
    check_k(k_categories)
    movies, trips, videos = (
        f"{input_path}/{layout.file_name}" for layout in (MOVIES, TRIPS, VIDEOS)
    )
    jobs = {
        "genre_count_report": (write_genre_counts, movies, {}),
        "genre_count_loose_report": (
            write_loose_genre_counts,
            movies,
            {"replace": True},
        ),
        "base_weekday_report": (
            write_weekday_totals,
            trips,
            {"fallback_date": fallback_date},
        ),
        "base_weekday_loose_report": (
            write_loose_weekday_totals,
            trips,
            {"replace": True},
        ),
        "top_fantasy_movies_report": (write_top_movies, input_path, {"k": k_movies}),
        "top_video_categories_report": (
            write_top_categories,
            videos,
            {"k": k_categories},
        ),
    }

    def run_report(name: str) -> DataFrame:
        job, source_path, options = jobs[name]
        report_dir = f"{output_path}/{name}"
        # The loose genre count does no validation, so it takes no quarantine path.
        if job is not write_loose_genre_counts:
            options = {**options, "quarantine_path": f"{output_path}/quarantine/{name}"}
        if not is_complete(spark, report_dir):
            job(spark, source_path, report_dir, **options)
        lines = spark.read.text(report_dir)
        return lines.select(
            lit(name).alias("report"), col("value").alias("report_line")
        )

    return union_tables(
        run_concurrently(spark, *(partial(run_report, name) for name in jobs))
    )
