"""Text exports for downstream tools. Each takes numbered lines and overwrites its output."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyline.functions.text import format_key_value_line, replace_text
from tallyline.operators.ordering import number_rows
from tallyline.operators.subtotals import union_tables
from tallyline.plans.movies.matching import ratings_of_genre
from tallyline.sinks.text import write_lines
from tallyline.sources.layouts import MOVIES, RATINGS, Layout
from tallyline.workspace import checkpoint, run_concurrently


def write_genre_extract(
    movie_lines: DataFrame, rating_lines: DataFrame, output_path: str, genre: str
) -> DataFrame:
    """Write the valid rating lines for a genre's movies verbatim.

    This much smaller extract produces the same genre ranking as the full ratings dataset.
    """
    genre_ratings = ratings_of_genre(
        MOVIES.valid(movie_lines), RATINGS.valid(rating_lines), genre
    )
    extract = checkpoint(genre_ratings.select("line_id", "line"))
    write_lines(extract, "line", output_path, replace=True)
    return extract


def write_ratings_by_movie(rating_lines: DataFrame, output_path: str) -> DataFrame:
    """Write every valid rating as `movie<TAB>user,rating`, globally sorted across output files.

    Rows are sorted by movie id as a string, then user id, then arrival order. A movie with many
    ratings can span several files, like any other range of the sort key.
    """
    ratings = RATINGS.valid(rating_lines).select(
        "movie_id", "user_id", "line_id", "rating"
    )
    export = number_rows(ratings, ["movie_id", "user_id", "line_id"], "line_no").select(
        "line_id",
        "line_no",
        format_key_value_line(["movie_id"], ["user_id", "rating"]).alias("export_line"),
    )
    write_lines(export, "export_line", output_path, replace=True)
    return export


def write_tab_separated(
    inputs: Mapping[Layout, DataFrame], output_path: str
) -> DataFrame:
    """Write each input as tab-separated text to `<output_path>/<table>`.

    Tabs inside fields are first replaced with spaces to preserve the field count. Malformed lines
    are converted too; only null and empty lines are dropped.
    """

    def export_table(layout: Layout) -> DataFrame:
        tsv_line = replace_text(
            replace_text(col("line"), "\t", " "), layout.separator, "\t"
        )
        lines = inputs[layout].filter("line != ''")
        export = lines.select(
            lit(layout.table).alias("table_name"),
            "line_id",
            tsv_line.alias("converted_line"),
        )
        write_lines(
            export, "converted_line", f"{output_path}/{layout.table}", replace=True
        )
        return export

    spark = next(iter(inputs.values())).sparkSession
    return union_tables(
        run_concurrently(spark, *(partial(export_table, layout) for layout in inputs))
    )
