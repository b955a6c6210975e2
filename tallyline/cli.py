"""Command-line interface: `python -m tallyline COMMAND ...`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from tallyline.defaults import GENRE
from tallyline.jobs import folders, loads, reports, upserts
from tallyline.jobs.all_reports import write_all_reports
from tallyline.jobs.archiving import archive_text
from tallyline.jobs.retention import LineStore
from tallyline.queries.registry import QUERIES
from tallyline.session import build_session
from tallyline.sinks.text import check_paths_disjoint
from tallyline.sources.archive import Archive
from tallyline.sources.layouts import MOVIES, RATINGS, TRIPS, VIDEOS
from tallyline.streaming import (
    joined_ratings,
    ratings,
    sessions,
    top_movies,
    totals,
    videos,
)

TABLE_LOADS = {
    "movies": loads.MOVIE_TABLE,
    "ratings": loads.RATING_TABLE,
    "trips": loads.TRIP_TABLE,
    "videos": loads.VIDEO_TABLE,
}
UPSERTS = {
    "movie-catalog": upserts.MOVIE_CATALOG,
    "movie-listings": upserts.MOVIE_LISTINGS,
    "latest-ratings": upserts.LATEST_RATINGS,
    "trip-days": upserts.TRIP_DAYS,
    "movie-rating-totals": upserts.MOVIE_RATING_TOTALS,
}
# Stream name -> (input layout, builder function, *readers for the builder's extra arguments).
STREAMS = {
    "genre-counts": (MOVIES, totals.keep_genre_counts),
    "weekday-totals": (TRIPS, totals.keep_weekday_totals),
    "top-movies": (RATINGS, top_movies.keep_top_movies, Archive.movies),
    "top-categories": (VIDEOS, totals.keep_top_categories),
    "current-category-means": (VIDEOS, videos.keep_current_category_means),
    "distinct-ratings": (RATINGS, ratings.keep_distinct_ratings),
    "daily-genre-ratings": (RATINGS, ratings.keep_daily_genre_ratings, Archive.movies),
    "rating-sessions": (RATINGS, sessions.keep_rating_sessions),
    "ratings-with-movies": (
        RATINGS,
        joined_ratings.keep_ratings_with_movies,
        lambda archive: archive.stream(MOVIES),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit before starting Spark if arguments are invalid or missing."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    command(SparkSession.getActiveSession() or build_session(), **options)


def _load(
    spark: SparkSession, name: str, input_path: str, output_path: str, **options: Any
) -> None:
    """Load text files into a typed Parquet table."""
    TABLE_LOADS[name].from_text(spark, input_path, output_path, **options)


def _archive(spark: SparkSession, name: str, input_path: str, archive_dir: str) -> None:
    """Number the lines of delivered text files and store them in the archive."""
    new_files = archive_text(
        Archive(spark, archive_dir), TABLE_LOADS[name].layout, input_path
    )
    print(f"new files: {len(new_files)}")


def _compact(
    spark: SparkSession,
    name: str,
    archive_dir: str,
    output_path: str,
    days: int | None = None,
) -> None:
    """Add the archive's new lines to a stored table of lines, and rewrite that as large files."""
    store = LineStore(spark, output_path)
    store.add(Archive(spark, archive_dir).lines(TABLE_LOADS[name].layout))
    store.maintain(days)
    for folder in store.unused_folders():
        print(f"no longer needed: {folder}")


def _route(spark: SparkSession, input_path: str, output_path: str) -> None:
    """List, as Parquet, which table each file of the delivery folders goes to."""
    check_paths_disjoint(spark, [input_path], [output_path])
    folders.route_files(spark, input_path).write.mode("overwrite").parquet(output_path)


def _upsert(spark: SparkSession, name: str, archive_dir: str, output_path: str) -> None:
    """Merge the archive's new deliveries into a stored table."""
    upsert = UPSERTS[name]
    new_deliveries = upsert.run(
        Archive(spark, archive_dir).lines(upsert.layout), output_path
    )
    print(f"new deliveries: {len(new_deliveries)}")


def _stream(
    spark: SparkSession,
    name: str,
    archive_dir: str,
    output_path: str,
    every: str | None = None,
) -> None:
    """Keep a stored table current while files are added to the archive."""
    archive = Archive(spark, archive_dir)
    layout, build_stream, *readers = STREAMS[name]
    extra_args = (read(archive) for read in readers)
    build_stream(archive.stream(layout), output_path, *extra_args).start(
        every
    ).awaitTermination()


def _query(spark: SparkSession, name: str, archive_dir: str, output_path: str) -> None:
    """Run any query on the archive and write its result as Parquet."""
    check_paths_disjoint(spark, [archive_dir], [output_path])
    QUERIES[name](spark, archive_dir).write.mode("overwrite").parquet(output_path)


def _parse_top_k(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "input_path": {"help": "a text file, folder or glob"},
    "archive_dir": {"help": "the folder of the line archive"},
    "output_path": {"help": "the folder to write"},
    "k": {"type": _parse_top_k, "help": "how many entries to list"},
    "--genre": {"help": f"the genre to rank; {GENRE} if omitted"},
    "--fallback-date": {
        "type": date.fromisoformat,
        "help": "the day that stands in for bad dates",
    },
    "--quarantine": {
        "dest": "quarantine_path",
        "help": "set malformed lines aside here",
    },
    "--with-ids": {
        "action": "store_true",
        "help": "each line follows its id and a tab",
    },
    "--days": {
        "type": int,
        "help": "expire deliveries more than so many days before the latest",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyline")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *args: str, choices: dict | None = None
    ) -> None:
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for arg in args:
            subparser.add_argument(arg, **_ARGUMENTS[arg])

    paths = ("input_path", "output_path")
    add_command("genre-counts", reports.write_genre_counts, *paths, "--quarantine")
    add_command("genre-counts-loose", reports.write_loose_genre_counts, *paths)
    add_command(
        "weekday-totals",
        reports.write_weekday_totals,
        *paths,
        "--fallback-date",
        "--quarantine",
    )
    add_command(
        "weekday-totals-loose",
        reports.write_loose_weekday_totals,
        *paths,
        "--quarantine",
    )
    add_command(
        "top-movies", reports.write_top_movies, *paths, "k", "--genre", "--quarantine"
    )
    add_command(
        "top-categories", reports.write_top_categories, *paths, "k", "--quarantine"
    )
    add_command("all-reports", write_all_reports, *paths, "--fallback-date")
    add_command(
        "load", _load, *paths, "--quarantine", "--with-ids", choices=TABLE_LOADS
    )
    add_command("route", _route, *paths)
    add_command("archive", _archive, "input_path", "archive_dir", choices=TABLE_LOADS)
    add_command(
        "compact", _compact, "archive_dir", "output_path", "--days", choices=TABLE_LOADS
    )
    add_command("upsert", _upsert, "archive_dir", "output_path", choices=UPSERTS)
    add_command(
        "stream", _stream, "archive_dir", "output_path", "--every", choices=STREAMS
    )
    add_command("query", _query, "archive_dir", "output_path", choices=QUERIES)
    return parser
