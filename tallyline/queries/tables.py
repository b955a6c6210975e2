"""Load, data quality, export and upsert queries over the archive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyline.defaults import GENRE, RETENTION_DAYS
from tallyline.jobs import exports, folders, loads, upserts
from tallyline.jobs.archiving import archive_text
from tallyline.jobs.intake import write_quarantine
from tallyline.jobs.retention import LineStore
from tallyline.operators.ordering import number_rows
from tallyline.operators.subtotals import union_tables
from tallyline.plans.movies.catalog import catalog_history
from tallyline.plans.quality.lines import delivery_quality
from tallyline.sources.archive import Archive, list_delivery_dates
from tallyline.sources.deliveries import ROUTES
from tallyline.sources.layouts import INPUTS, MOVIES, RATINGS, Layout
from tallyline.workspace import run_concurrently, new_scratch_folder

# Number of incremental runs used to build a stored table from the archive.
N_RUNS = 3


def load_movies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load movie lines into a typed table with an array of genres."""
    return _run_load(spark, archive_dir, loads.MOVIE_TABLE)


def load_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load rating lines into a typed table."""
    return _run_load(spark, archive_dir, loads.RATING_TABLE)


def load_trips(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the trip log into a typed table with dates and weekday labels."""
    return _run_load(spark, archive_dir, loads.TRIP_TABLE)


def load_videos(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load video lines, which have a variable field count, into a typed table."""
    return _run_load(spark, archive_dir, loads.VIDEO_TABLE)


def route_folder_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Route each delivered file to a table by file name, or mark it as ignored."""
    archive = Archive(spark, archive_dir)
    root = _new_output_path(spark, "deliveries")
    routed_dfs = [
        archive.lines(layout).withColumn("file_name", lit(layout.file_name))
        for layout in ROUTES.values()
    ]
    folders.write_delivery_folders(
        union_tables([*routed_dfs, archive.stray_lines()]), root
    )
    return folders.route_files(spark, root)


def quarantine_bad_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Quarantine malformed lines from all four inputs and return them with rejection reasons."""
    archive = Archive(spark, archive_dir)
    path = _new_output_path(spark, "quarantine")
    malformed = union_tables(
        layout.malformed(archive.lines(layout)) for layout in INPUTS
    )
    write_quarantine(malformed, path)
    return spark.read.schema(malformed.schema).parquet(path)


def delivery_quality_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count valid, empty, malformed and duplicate lines per input and delivery."""
    archive = Archive(spark, archive_dir)
    return union_tables(
        delivery_quality(archive.lines(layout), layout) for layout in INPUTS
    )


def fantasy_ratings_extract(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export the rating files filtered to Fantasy movies."""
    archive = Archive(spark, archive_dir)
    return exports.write_genre_extract(
        archive.lines(MOVIES),
        archive.lines(RATINGS),
        _new_output_path(spark, "extract"),
        GENRE,
    )


def export_ratings_by_movie(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Export all ratings as key-value lines, globally sorted by movie."""
    lines = Archive(spark, archive_dir).lines(RATINGS)
    return exports.write_ratings_by_movie(lines, _new_output_path(spark, "export"))


def convert_to_tab_separated(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Convert the movie and rating files to tab-separated text."""
    archive = Archive(spark, archive_dir)
    inputs = {layout: archive.lines(layout) for layout in (MOVIES, RATINGS)}
    return exports.write_tab_separated(inputs, _new_output_path(spark, "converted"))


def upsert_movie_catalog(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert the movie catalog, keeping one current row per movie."""
    return _run_incremental_upserts(spark, archive_dir, upserts.MOVIE_CATALOG)


def upsert_latest_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert the latest rating per user and movie."""
    return _run_incremental_upserts(spark, archive_dir, upserts.LATEST_RATINGS)


def upsert_trip_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert trip metrics per base and day, applying all restatements."""
    return _run_incremental_upserts(spark, archive_dir, upserts.TRIP_DAYS)


def merge_movie_rating_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Incrementally aggregate the rating count, sum and mean per movie."""
    return _run_incremental_upserts(spark, archive_dir, upserts.MOVIE_RATING_TOTALS)


def movie_catalog_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every stored version of each movie's title and genres, with its effective dates."""
    return catalog_history(
        _run_incremental_upserts(spark, archive_dir, upserts.MOVIE_LISTINGS)
    )


def archive_text_deliveries(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest text files into a new archive over two runs and return all of its lines."""
    old = Archive(spark, archive_dir)
    new = Archive(spark, _new_output_path(spark, "archive"))
    return union_tables(
        run_concurrently(
            spark, *(partial(_rearchive, old, new, layout) for layout in INPUTS)
        )
    )


def compact_rating_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compact the stored rating lines, apply one-year retention and return the remaining lines."""
    lines = Archive(spark, archive_dir).lines(RATINGS)
    store = LineStore(spark, _new_output_path(spark, "lines"))
    for delivery_dates in _plan_incremental_runs(lines):
        store.add(lines.filter(col("delivered_on").isin(delivery_dates)))
    store.maintain(RETENTION_DAYS)
    return store.read()


def _new_output_path(spark: SparkSession, label: str) -> str:
    return f"{new_scratch_folder(spark, label)}/output"


def _run_load(
    spark: SparkSession, archive_dir: str, load: loads.TableLoad
) -> DataFrame:
    lines = Archive(spark, archive_dir).lines(load.layout)
    folder = new_scratch_folder(spark, "load")
    folders.replay_with_ids(lines, f"{folder}/text")
    paths = (f"{folder}/{name}" for name in ("text", "table", "quarantine"))
    return load.from_text(spark, *paths, with_ids=True)


def _plan_incremental_runs(lines: DataFrame) -> list[list[date]]:
    """Return cumulative delivery dates per run. Each run processes only the new deliveries."""
    dates = list_delivery_dates(lines)
    return [dates[: len(dates) * run // N_RUNS] for run in range(1, N_RUNS + 1)]


def _run_incremental_upserts(
    spark: SparkSession, archive_dir: str, upsert: upserts.UpsertSpec
) -> DataFrame:
    lines = Archive(spark, archive_dir).lines(upsert.layout)
    path = _new_output_path(spark, "upsert")
    for delivery_dates in _plan_incremental_runs(lines):
        upsert.run(lines, path, delivery_dates)
    return upsert.table(spark, path).read()


def _rearchive(old: Archive, new: Archive, layout: Layout) -> DataFrame:
    """Re-ingest one input in two runs: the first stops mid-delivery, the second sees all files."""
    lines = old.lines(layout)
    landing_dir = _new_output_path(old.spark, "inbox")
    if dates := list_delivery_dates(lines):
        folders.replay_as_ordered_files(
            lines, landing_dir, cut_on=dates[len(dates) // 2]
        )
        archive_text(new, layout, f"{landing_dir}/drop=1")
        archive_text(new, layout, landing_dir)
        lines = new.lines(layout)
    numbered = number_rows(lines, ["line_id"], "line_no")
    return numbered.select(
        lit(layout.table).alias("table_name"), "line_no", *lines.columns
    )
