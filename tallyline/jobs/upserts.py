"""Incremental, idempotent upserts of deliveries into stored tables.

A run reads only unprocessed lines and commits each delivery's high-water mark (its last line id)
atomically with the merged rows. A duplicate delivery is therefore a no-op, a delivery with a new
file resumes from its mark, and an interrupted run is safe to retry. The result does not depend on
the order of the deliveries or on how they are batched into runs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyline.operators.ranking import latest_per_key
from tallyline.plans.ratings.totals import given, mean_rating, rating_total_aggregates
from tallyline.plans.trips.days import filter_valid_dates
from tallyline.sinks.tables import MergedTable
from tallyline.sources.archive import get_high_water_marks, select_incremental_lines
from tallyline.sources.layouts import MOVIES, RATINGS, TRIPS, Layout


@dataclass(frozen=True)
class UpsertSpec:
    """Defines how to map valid lines to table rows (`prepare`) and merge them by key (`combine`)."""

    layout: Layout
    schema: str
    prepare: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, path: str) -> MergedTable:
        """Return the target table at `path`."""
        return MergedTable(spark, path, self.schema, self.combine)

    def run(
        self, lines: DataFrame, path: str, deliveries: list[date] | None = None
    ) -> list[date]:
        """Upsert `deliveries` (default: all in `lines`) and return the dates that had new lines.

        `lines` must contain every line received so far for those deliveries. Malformed lines are
        skipped.
        """
        table = self.table(lines.sparkSession, path)
        committed_marks = table.latest().progress.get("deliveries", {})
        if deliveries is not None:
            lines = lines.filter(col("delivered_on").isin(deliveries))
        source_marks = get_high_water_marks(lines)
        stored_marks = {
            day: committed_marks[str(day)]
            for day in source_marks
            if str(day) in committed_marks
        }
        new_lines, delivery_dates = select_incremental_lines(
            lines, source_marks, stored_marks
        )
        if delivery_dates:
            updated_marks = committed_marks | {
                str(day): source_marks[day] for day in delivery_dates
            }
            table.merge(
                self.prepare(self.layout.valid(new_lines)), deliveries=updated_marks
            )
        return delivery_dates


def _prepare_catalog(movies: DataFrame) -> DataFrame:
    return movies.selectExpr("*", "delivered_on AS first_delivered_on", "1L AS n_lines")


def _merge_catalog(rows: DataFrame) -> DataFrame:
    aggregates = [
        F.min("first_delivered_on").alias("first_delivered_on"),
        F.sum("n_lines").alias("n_lines"),
    ]
    return latest_per_key(
        rows, ["movie_id"], ["title", "genres", "line_id"], totals=aggregates
    )


def _merge_ratings(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("rated_at", "line_id", "rating")).alias("latest")
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(latest)
        .select(
            "user_id", "movie_id", "latest.rating", "latest.rated_at", "latest.line_id"
        )
    )


def _prepare_daily_trips(trips: DataFrame) -> DataFrame:
    return filter_valid_dates(trips).selectExpr("*", "1L AS n_lines")


def _merge_daily_trips(rows: DataFrame) -> DataFrame:
    value_cols = ["active_vehicles", "trips", "line_id"]
    n_lines = F.sum("n_lines").alias("n_lines")
    return latest_per_key(rows, ["base", "trip_date"], value_cols, totals=[n_lines])


def _prepare_rating_totals(ratings: DataFrame) -> DataFrame:
    return given(ratings).selectExpr(
        "movie_id",
        "1L AS n_ratings",
        "bigint(rating) AS rating_sum",
        "double(rating) AS avg_rating",
        "delivered_on AS last_delivered_on",
    )


def _merge_rating_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("movie_id")
        .agg(
            *rating_total_aggregates(),
            F.max("last_delivered_on").alias("last_delivered_on")
        )
        .select(
            "movie_id", "n_ratings", "rating_sum", mean_rating(), "last_delivered_on"
        )
    )


# One current row per movie, taken from its latest line.
MOVIE_CATALOG = UpsertSpec(
    MOVIES,
    "movie_id string, title string, genres array<string>, line_id bigint, "
    "first_delivered_on date, n_lines bigint",
    _prepare_catalog,
    _merge_catalog,
)

# The latest line per movie and delivery, from which `catalog_history` derives versions. Unchanged
# lines are also kept, because an earlier delivery may arrive late with different values.
MOVIE_LISTINGS = UpsertSpec(
    MOVIES,
    "movie_id string, delivered_on date, title string, genres array<string>, line_id bigint",
    lambda movies: movies,
    lambda rows: latest_per_key(
        rows, ["movie_id", "delivered_on"], ["title", "genres", "line_id"]
    ),
)

# The latest rating per user and movie by event time, so a late-arriving older rating never
# overwrites a newer one. A null timestamp is treated as the oldest.
LATEST_RATINGS = UpsertSpec(
    RATINGS,
    "user_id int, movie_id string, rating int, rated_at timestamp, line_id bigint",
    given,
    _merge_ratings,
)

# One row of metrics per base and day. A restatement overwrites the earlier values.
TRIP_DAYS = UpsertSpec(
    TRIPS,
    "base string, trip_date date, active_vehicles int, trips int, line_id bigint, n_lines bigint",
    _prepare_daily_trips,
    _merge_daily_trips,
)

# Cumulative rating count, sum and mean per movie across all deliveries.
MOVIE_RATING_TOTALS = UpsertSpec(
    RATINGS,
    "movie_id string, n_ratings bigint, rating_sum bigint, avg_rating double, "
    "last_delivered_on date",
    _prepare_rating_totals,
    _merge_rating_totals,
)
