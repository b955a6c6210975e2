"""The six text report jobs. Each reads text files, writes a report and returns it as a DataFrame.

An input path can be a file, a directory or a glob. A malformed line fails the job with an error
that quotes it, unless `quarantine_path` is set. Each report is fully computed before its output is
modified, so an input failure leaves the last successful report in place.
"""

from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    isnotnull,
    lit,
    when,
)

from tallyline.defaults import GENRE
from tallyline.functions.dates import WEEKDAYS
from tallyline.functions.numbers import format_mean, format_ratio, round_mean
from tallyline.functions.text import (
    join_fields,
    format_key_value_line,
    format_tuple_line,
)
from tallyline.jobs.intake import validate_and_summarize
from tallyline.operators.ranking import check_k, top_k_position
from tallyline.plans.movies.genres import genre_counts
from tallyline.plans.movies.rankings import top_movies
from tallyline.plans.ratings.totals import rating_totals
from tallyline.plans.trips.totals import base_weekday_totals
from tallyline.plans.videos.categories import category_means, top_categories
from tallyline.sinks.text import check_paths_disjoint, check_output_absent, write_lines
from tallyline.sources.layouts import (
    LOOSE_MOVIES,
    LOOSE_TRIPS,
    MOVIES,
    RATINGS,
    TRIPS,
    VIDEOS,
)
from tallyline.sources.text import read_lines
from tallyline.workspace import checkpoint, run_concurrently


def write_genre_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write `genre<TAB>n` lines sorted by genre, overwriting any existing output."""
    check_paths_disjoint(spark, [input_path], [output_path, quarantine_path])
    counts = validate_and_summarize(
        read_lines(spark, input_path), MOVIES, genre_counts, quarantine_path
    )
    report = counts.withColumn("report_line", format_key_value_line(["genre"], ["n"]))
    write_lines(report.orderBy("genre"), "report_line", output_path, replace=True)
    return report


def write_loose_genre_counts(
    spark: SparkSession, input_path: str, output_path: str, replace: bool = False
) -> DataFrame:
    """Write unsorted `(genre,n)` lines, reading genres from the last field of each input line.

    Input lines are not validated and may have any number of fields. If the output already exists,
    the job fails without modifying it, unless `replace` is set.
    """
    check_paths_disjoint(spark, [input_path], [output_path])
    if not replace:
        check_output_absent(spark, output_path)
    counts = validate_and_summarize(
        read_lines(spark, input_path), LOOSE_MOVIES, genre_counts, None
    )
    report = counts.withColumn("report_line", format_tuple_line("genre", "n"))
    write_lines(report, "report_line", output_path, replace=replace)
    return report


def write_weekday_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fallback_date: date | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write `base,DAY<TAB>trips,vehicles` lines, overwriting any existing output.

    Lines are sorted bytewise by `base,N`, where N ranges from 0 (Sunday) to 6. Invalid dates count
    toward the weekday of `fallback_date` or, if it is unset, weekday `0`, which sorts before Sunday.
    """
    check_paths_disjoint(spark, [input_path], [output_path, quarantine_path])
    summarize = partial(base_weekday_totals, fallback_date=fallback_date)
    report = validate_and_summarize(
        read_lines(spark, input_path), TRIPS, summarize, quarantine_path
    ).withColumn(
        "report_line",
        format_key_value_line(["base", "weekday"], ["trips", "active_vehicles"]),
    )
    weekday_pos = array_position(lit(list(WEEKDAYS)), col("weekday"))
    weekday_sort_key = when(
        weekday_pos > 0, (weekday_pos - 1).cast("string")
    ).otherwise("")
    sorted_report = report.orderBy(join_fields(",", "base", weekday_sort_key))
    write_lines(sorted_report, "report_line", output_path, replace=True)
    return report


def write_loose_weekday_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write unsorted `(base,DAY,trips,vehicles)` lines, ignoring extra input fields.

    Invalid dates are grouped separately under weekday `0`. If the output already exists, the job
    fails without modifying it, unless `replace` is set.
    """
    check_paths_disjoint(spark, [input_path], [output_path, quarantine_path])
    if not replace:
        check_output_absent(spark, output_path)
    lines = read_lines(spark, input_path)
    totals = validate_and_summarize(
        lines, LOOSE_TRIPS, base_weekday_totals, quarantine_path
    )
    report = totals.withColumn("report_line", format_tuple_line(*totals.columns))
    write_lines(report, "report_line", output_path, replace=replace)
    return report


def write_top_movies(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int,
    genre: str = GENRE,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write `title<TAB>mean` lines for a genre's top k movies, in ascending order of rating.

    The input is a directory, or a glob of directories, containing movies.dat and ratings.dat. Other
    files are ignored. Any existing output is overwritten.
    """
    check_k(k)
    movie_path, rating_path = (
        f"{input_path}/{layout.file_name}" for layout in (MOVIES, RATINGS)
    )
    check_paths_disjoint(
        spark, [movie_path, rating_path], [output_path, quarantine_path]
    )
    select_titles = partial(_titles_in_genre, genre=genre)
    candidates, totals = run_concurrently(
        spark,
        lambda: validate_and_summarize(
            read_lines(spark, movie_path), MOVIES, select_titles, quarantine_path
        ),
        lambda: validate_and_summarize(
            read_lines(spark, rating_path), RATINGS, rating_totals, quarantine_path
        ),
    )
    formatted_mean = format_ratio(col("rating_sum"), col("n_ratings"), 1)
    report = checkpoint(
        top_movies(candidates, totals, k).select(
            "movie_id",
            "title",
            "avg_rating",
            top_k_position(["avg_rating", "movie_id"]).alias("line_no"),
            format_key_value_line(["title"], [formatted_mean]).alias("report_line"),
        )
    )
    write_lines(report.orderBy("line_no"), "report_line", output_path, replace=True)
    return report


def write_top_categories(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with `category mean` lines for the top k categories, highest last."""
    check_k(k)
    check_paths_disjoint(spark, [input_path], [output_path, quarantine_path])
    means = validate_and_summarize(
        read_lines(spark, input_path), VIDEOS, category_means, quarantine_path
    )
    mean = col("avg_rating")
    report = top_categories(means, k).select(
        "category",
        "avg_rating",
        top_k_position([round_mean(mean), "category"]).alias("line_no"),
        join_fields(" ", "category", format_mean(mean, 4)).alias("report_line"),
    )
    write_lines(report.orderBy("line_no"), "report_line", output_path, replace=True)
    return report


def _titles_in_genre(movies: DataFrame, *also_by: str, genre: str) -> DataFrame:
    """Return the minimum title, grouped by movie and the `also_by` columns.

    Only rows that match the genre or have a non-null `also_by` column are included.
    """
    predicate = reduce(or_, map(isnotnull, also_by), array_contains("genres", genre))
    return (
        movies.filter(predicate)
        .groupBy("movie_id", *also_by)
        .agg(F.min("title").alias("title"))
    )
