"""Jobs that load lines into typed Parquet tables, one row per valid line."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.jobs.intake import write_quarantine
from tallyline.sinks.text import check_paths_disjoint
from tallyline.sources.layouts import MOVIES, RATINGS, TRIPS, VIDEOS, Layout
from tallyline.sources.text import read_lines_with_ids, read_numbered_lines
from tallyline.workspace import checkpoint, run_concurrently


@dataclass(frozen=True)
class TableLoad:
    """Loads the lines of one layout into a table with a declared schema."""

    layout: Layout
    columns: str

    @property
    def schema(self) -> StructType:
        """The table schema: lineage columns followed by the typed data columns."""
        return StructType.fromDDL(f"line_id bigint, delivered_on date, {self.columns}")

    def from_text(
        self,
        spark: SparkSession,
        input_path: str,
        table_path: str,
        quarantine_path: str | None = None,
        with_ids: bool = False,
    ) -> DataFrame:
        """Read a text file, directory or glob and load it with `from_lines`.

        Line ids are generated unless `with_ids` is set, which expects `line_id<TAB>line` input.
        """
        check_paths_disjoint(spark, [input_path], [table_path, quarantine_path])
        read = read_lines_with_ids if with_ids else read_numbered_lines
        return self.from_lines(read(spark, input_path), table_path, quarantine_path)

    def from_lines(
        self, lines: DataFrame, table_path: str, quarantine_path: str | None = None
    ) -> DataFrame:
        """Parse numbered lines, overwrite the table with the valid rows, and return the table.

        Without a `quarantine_path`, a malformed line fails the load before the table is modified.
        """
        spark = lines.sparkSession
        layout = self.layout
        schema = self.schema
        if quarantine_path is None:
            valid = checkpoint(layout.valid_or_fail(lines).to(schema))
            writes = []
        else:
            parsed = checkpoint(layout.flagged(lines).select(*schema.names, "fault"))
            malformed = parsed.filter("fault IS NOT NULL").select("fault.row.*")
            valid = parsed.filter("fault IS NULL").to(schema)
            writes = [
                partial(
                    write_quarantine, malformed, f"{quarantine_path}/{layout.table}"
                )
            ]
        writes.append(partial(valid.write.mode("overwrite").parquet, table_path))
        run_concurrently(spark, *writes)
        return spark.read.schema(schema).parquet(table_path)


MOVIE_TABLE = TableLoad(MOVIES, "movie_id string, title string, genres array<string>")
RATING_TABLE = TableLoad(
    RATINGS,
    "user_id int, movie_id string, rating int, extra string, rated_at timestamp",
)
TRIP_TABLE = TableLoad(
    TRIPS, "base string, trip_date date, weekday string, active_vehicles int, trips int"
)
VIDEO_TABLE = TableLoad(
    VIDEOS,
    "video_id string, uploader string, category string, seconds bigint, views bigint, "
    "related array<string>, rating double",
)
