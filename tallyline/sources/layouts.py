"""Record layouts and validation rules for movie, rating, trip and video lines.

A layout parses a DataFrame with a `line` column into typed rows, whether it comes from text files,
the archive or a stream. Other columns are passed through. Each line is classified as:

* empty: it is null or has no fields, and is skipped.
* malformed: it has the wrong field count, or a non-numeric value in a required numeric field.
* valid: anything else. An unparseable date or time becomes null and does not invalidate the line.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    greatest,
    inline,
    input_file_name,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nvl2,
    raise_error,
    size,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from tallyline.functions.dates import parse_date, weekday_index, weekday_label
from tallyline.functions.numbers import parse_count, parse_decimal, parse_int
from tallyline.functions.text import (
    field,
    split_drop_empty,
    split_drop_trailing,
    trimmed,
)

VALID = "valid"
EMPTY = "empty"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

UNLIMITED_FIELDS = 2**31 - 1


@dataclass(frozen=True)
class Layout:
    """Rules for splitting, validating and parsing the lines of one input.

    Attributes:
        table: the input's table name in the archive.
        file_name: the input's file name in a delivery folder.
        stand_in: a minimal valid line that supplies placeholder values; see `flagged`.
        pick: extracts the columns computed for every line from the array of fields.
        numbers_ok: checks that the required numeric fields in the extracted columns are valid.
        derive: builds the remaining columns from the extracted ones. Only evaluated if used.
    """

    table: str
    file_name: str
    stand_in: str
    separator: str
    min_fields: int
    max_fields: int
    pick: Callable[[Column], dict[str, Column]]
    numbers_ok: Callable[[], Column]
    derive: Callable[[], dict[str, Column]]
    split: Callable[[Column, str], Column] = split_drop_empty

    def valid(self, lines: DataFrame) -> DataFrame:
        """Parse valid lines into typed columns and drop all other lines."""
        return self._typed(self._picked(lines).filter(self._is_valid))

    def valid_or_fail(self, lines: DataFrame) -> DataFrame:
        """Like `valid`, but fail on the first malformed line and include it in the error."""
        # Validate in a filter, since an unused column would be pruned. input_file_name() also makes
        # the filter non-deterministic, so Spark cannot push later predicates below it.
        template = f"Malformed line in {self.table} (%s): '%s' %s"
        error_message = format_string(template, self._status, "line", input_file_name())
        predicate = (
            when(self._is_valid, True)
            .when(col("n_fields") == 0, False)
            .otherwise(raise_error(error_message))
        )
        return self._typed(self._picked(lines).filter(predicate))

    def classified(self, lines: DataFrame) -> DataFrame:
        """Add `n_fields` and a `status` (valid, empty, field_count or bad_number) to every line."""
        return self._picked(lines).select(
            *lines.columns, "n_fields", self._status.alias("status")
        )

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines with `table_name`, `n_fields` and `reason` columns."""
        invalid_lines = (
            self._picked(lines).filter("n_fields > 0").filter(~self._is_valid)
        )
        return invalid_lines.select(*self._fault_columns(lines))

    def flagged(self, lines: DataFrame) -> DataFrame:
        """Parse all non-empty lines and add a `fault` column that is null for valid lines.

        For a malformed line, `fault` holds its `row` as returned by `malformed` and a unique ID,
        and the typed columns take placeholder values from `stand_in`. Adding `fault` to the
        grouping key therefore preserves each malformed line as its own group in an aggregation.
        """
        error_row = struct(*self._fault_columns(lines)).alias("row")
        error = when(~self._is_valid, struct(error_row, monotonically_increasing_id()))
        flagged_lines = (
            self._picked(lines).filter("n_fields > 0").withColumn("fault", error)
        )
        return self._typed(flagged_lines.withColumns(self._stand_ins))

    def _picked(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("_fields", self._fields).select(
            *lines.columns, self._picker
        )

    def _typed(self, extracted: DataFrame) -> DataFrame:
        temp_columns = [name for name in self._picks if name.startswith("_")]
        return extracted.withColumns(self._derived).drop("n_fields", *temp_columns)

    def _fault_columns(self, lines: DataFrame) -> list[Column | str]:
        table_name = lit(self.table).alias("table_name")
        reason = self._status.alias("reason")
        return [table_name, *lines.columns, "n_fields", reason]

    @cached_property
    def _fields(self) -> Column:
        return self.split(coalesce("line", lit("")), self.separator)

    @cached_property
    def _picks(self) -> dict[str, Column]:
        return {"n_fields": size("_fields"), **self.pick(col("_fields"))}

    @cached_property
    def _picker(self) -> Column:
        # A single-row generator blocks predicate pushdown. With a plain projection, pushed-down
        # filters would duplicate the split expression for every field they reference.
        return inline(
            array(struct(*(c.alias(name) for name, c in self._picks.items())))
        )

    @cached_property
    def _stand_ins(self) -> dict[str, Column]:
        placeholders = self.pick(self.split(lit(self.stand_in), self.separator))
        return {
            name: nvl2("fault", value, name) for name, value in placeholders.items()
        }

    @cached_property
    def _derived(self) -> dict[str, Column]:
        return self.derive()

    @cached_property
    def _width_ok(self) -> Column:
        return col("n_fields").between(self.min_fields, self.max_fields)

    @cached_property
    def _is_valid(self) -> Column:
        return self._width_ok & self.numbers_ok()

    @cached_property
    def _status(self) -> Column:
        return (
            when(self._is_valid, VALID)
            .when(col("n_fields") == 0, EMPTY)
            .when(self._width_ok, BAD_NUMBER)
            .otherwise(FIELD_COUNT)
        )


# movie_id::title::genre|genre
MOVIES = Layout(
    table="movie_lines",
    file_name="movies.dat",
    stand_in="0::title::genre",
    separator="::",
    min_fields=3,
    max_fields=3,
    pick=lambda fields: {
        "movie_id": field(fields, 1),
        "title": field(fields, 2),
        "genres": field(fields, 3),
    },
    numbers_ok=lambda: parse_int(col("movie_id")).isNotNull(),
    derive=lambda: {
        "movie_id": trimmed(col("movie_id")),
        "genres": split_drop_empty(col("genres"), "|"),
    },
)

# user_id::movie_id::rating::extra. The rating may be blank; extra is usually Unix epoch seconds.
RATINGS = Layout(
    table="rating_lines",
    file_name="ratings.dat",
    stand_in="0::0::0::0",
    separator="::",
    min_fields=4,
    max_fields=4,
    pick=lambda fields: {
        "user_id": parse_int(field(fields, 1)),
        "movie_id": field(fields, 2),
        "rating": parse_int(field(fields, 3)),
        "_rating_text": field(fields, 3),
        "extra": field(fields, 4),
    },
    numbers_ok=lambda: isnotnull("user_id")
    & (isnotnull("rating") | (trimmed(col("_rating_text")) == "")),
    derive=lambda: {
        "movie_id": trimmed(col("movie_id")),
        "rated_at": timestamp_seconds(parse_count(col("extra"))),
    },
)

# base,month/day/year,active_vehicles,trips
TRIPS = Layout(
    table="trip_lines",
    file_name="trips.csv",
    stand_in="base,1/1/2000,0,0",
    separator=",",
    min_fields=4,
    max_fields=4,
    pick=lambda fields: {
        "base": field(fields, 1),
        "date_text": field(fields, 2),
        "active_vehicles": parse_int(field(fields, 3)),
        "trips": parse_int(field(fields, 4)),
    },
    numbers_ok=lambda: isnotnull("active_vehicles") & isnotnull("trips"),
    derive=lambda: {
        "trip_date": (trip_date := parse_date(col("date_text"))),
        "weekday": weekday_label(weekday_index(trip_date)),
    },
)


def _video_columns() -> dict[str, Column]:
    fields = col("_all")
    n_related = size("_all") - 7
    return {
        "video_id": trimmed(field(fields, 1)),
        "uploader": trimmed(field(fields, 2)),
        "category": trimmed(field(fields, 4)),
        "seconds": when(n_related >= 0, parse_count(col("seconds"))),
        "views": when(n_related >= 0, parse_count(col("views"))),
        "related": transform(F.slice(fields, 7, greatest(n_related, lit(0))), trimmed),
    }


# video_id|uploader|age|category|seconds|views|up to three related ids|rating
VIDEOS = Layout(
    table="video_lines",
    file_name="videos.txt",
    stand_in="video|uploader|0|category|0",
    separator="|",
    min_fields=4,
    max_fields=10,
    pick=lambda fields: {
        "_all": fields,
        "seconds": field(fields, 5),
        "views": field(fields, 6),
        "rating": parse_decimal(field(fields, -1)),
    },
    numbers_ok=lambda: isnotnull("rating"),
    derive=_video_columns,
)

# Lenient movie layout: any field count, no validation. Genres come last and may be empty strings.
LOOSE_MOVIES = replace(
    MOVIES,
    split=split_drop_trailing,
    min_fields=1,
    max_fields=UNLIMITED_FIELDS,
    pick=lambda fields: {"genres": field(fields, -1)},
    numbers_ok=lambda: lit(True),
    derive=lambda: {"genres": split_drop_trailing(col("genres"), "|")},
)

# Lenient trip layout: empty fields keep their position and extra fields are ignored.
LOOSE_TRIPS = replace(TRIPS, split=split_drop_trailing, max_fields=UNLIMITED_FIELDS)

INPUTS = (MOVIES, RATINGS, TRIPS, VIDEOS)
