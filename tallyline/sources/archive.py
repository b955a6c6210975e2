"""The raw archive: a folder of Parquet tables that store every delivered line, unparsed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyline import files
from tallyline.sources.layouts import MOVIES, RATINGS, TRIPS, VIDEOS, Layout

# line_id is unique per table and increases in arrival order. An unreadable line is null.
LINE_SCHEMA = "line_id bigint, delivered_on date, line string"
UNROUTED_SCHEMA = "line_id bigint, delivered_on date, file_name string, line string"
UNROUTED_TABLE = "other_lines"

_LINE_COLUMNS = ["line_id", "delivered_on", "line"]


def list_delivery_dates(lines: DataFrame) -> list[date]:
    """Return the sorted distinct delivery dates. Collects at most one row per calendar day."""
    return sorted(day for (day,) in lines.select("delivered_on").distinct().collect())


def get_high_water_marks(lines: DataFrame) -> dict[date, int]:
    """Return the maximum `line_id` per delivery date, to track progress as a delivery grows."""
    return dict(lines.groupBy("delivered_on").agg(F.max("line_id")).collect())


def by_delivery(values_by_date: Mapping[date, int]) -> Column:
    """Look up each row's `delivered_on` in `values_by_date`, returning null if it is missing."""
    entries = ", ".join(
        f"DATE '{day}', {value}L" for day, value in values_by_date.items()
    )
    return expr(f"map({entries})[delivered_on]" if values_by_date else "bigint(NULL)")


def select_incremental_lines(
    lines: DataFrame, available: Mapping[date, int], processed: Mapping[date, int]
) -> tuple[DataFrame, list[date]]:
    """Return the lines between two sets of high-water marks, and their delivery dates.

    `processed` is exclusive and `available` is inclusive; see `get_high_water_marks`.
    """
    dates = sorted(
        day
        for day, max_id in available.items()
        if day not in processed or max_id > processed[day]
    )
    is_new = coalesce(col("line_id") > by_delivery(processed), lit(True))
    is_available = col("line_id") <= by_delivery(available)
    return lines.filter(col("delivered_on").isin(dates) & is_new & is_available), dates


@dataclass(frozen=True)
class Archive:
    """Reads the tables at `<folder>/<name>.parquet` as raw lines or as valid, typed rows."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of an archive table."""
        return f"{self.folder}/{table}.parquet"

    def lines(self, layout: Layout) -> DataFrame:
        """Read all raw lines of one input."""
        reader = self.spark.read.schema(LINE_SCHEMA)
        return reader.parquet(self.path(layout.table)).select(*_LINE_COLUMNS)

    def stream(self, layout: Layout, files_per_batch: int | None = None) -> DataFrame:
        """Stream the raw lines of one input, picking up new files as they are added."""
        reader = self.spark.readStream.schema(LINE_SCHEMA)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(layout.table)
        if files.is_file(self.spark, path):
            # Spark only streams from folders and globs, so match a single file with a glob.
            path = self.path(f"{{{layout.table}}}")
        return reader.parquet(path).select(*_LINE_COLUMNS)

    def stray_lines(self) -> DataFrame:
        """Read the lines of delivered files that were not routed to any input."""
        return self.spark.read.schema(UNROUTED_SCHEMA).parquet(
            self.path(UNROUTED_TABLE)
        )

    def movies(self) -> DataFrame:
        """Read the valid movie records."""
        return MOVIES.valid(self.lines(MOVIES))

    def ratings(self) -> DataFrame:
        """Read the valid rating records, including those with a blank rating."""
        return RATINGS.valid(self.lines(RATINGS))

    def trips(self) -> DataFrame:
        """Read the valid trip records, including those with an unparseable date."""
        return TRIPS.valid(self.lines(TRIPS))

    def videos(self) -> DataFrame:
        """Read the valid video records."""
        return VIDEOS.valid(self.lines(VIDEOS))
