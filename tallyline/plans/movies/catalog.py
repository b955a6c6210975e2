"""Deduplicated views of the movie records, so that repeated records cause no join fan-out.

A movie's genres are the union of the genres in its records. Conflicting titles resolve to the
lexicographically smallest one, which is independent of input order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
    xxhash64,
)


def movie_titles(movies: DataFrame) -> DataFrame:
    """Return one (`movie_id`, `title`) row per movie."""
    return movies.groupBy("movie_id").agg(F.min("title").alias("title"))


def titles_in_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Return (`movie_id`, `title`) per movie, from the records with an exact match for `genre`."""
    return movie_titles(movies.filter(array_contains("genres", genre)))


def genre_titles(movies: DataFrame) -> DataFrame:
    """Return (`movie_id`, `genre`, `title`) per movie and genre, from records with that genre."""
    return (
        movies.select("movie_id", explode("genres").alias("genre"), "title")
        .groupBy("movie_id", "genre")
        .agg(F.min("title").alias("title"))
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (`movie_id`, `genre`) pairs."""
    return genre_titles(movies).drop("title")


def movie_genres_with_first_flag(movies: DataFrame) -> DataFrame:
    """Return `movie_genres` with `is_first` set on one row per movie, to avoid double counting."""
    first_genre = F.min("genre").over(Window.partitionBy("movie_id"))
    return movie_genres(movies).withColumn("is_first", col("genre") == first_genre)


def genre_combinations(movies: DataFrame) -> DataFrame:
    """Return `movie_id`, sorted `genres` and their hash, `combination`, for movies with a genre."""
    return (
        movie_genres(movies)
        .groupBy("movie_id")
        .agg(sort_array(collect_list("genre")).alias("genres"))
        .withColumn("combination", xxhash64("genres"))
    )


def catalog_history(listings: DataFrame) -> DataFrame:
    """Build the catalog's SCD Type 2 history from one row per movie and delivery that lists it.

    Each delivery that changes the title or genres starts a new version at `valid_from`. `valid_to`
    is the date of the next change (exclusive), or null for the current version.
    """
    movie_window = Window.partitionBy("movie_id").orderBy("delivered_on")
    attributes = struct("title", "genres")
    flagged = listings.withColumn(
        "is_same", attributes.eqNullSafe(lag(attributes).over(movie_window))
    )
    return flagged.filter("NOT is_same").select(
        "movie_id",
        row_number().over(movie_window).alias("version_no"),
        "title",
        "genres",
        col("delivered_on").alias("valid_from"),
        lead("delivered_on").over(movie_window).alias("valid_to"),
    )


def conflicting_movie_lines(movies: DataFrame) -> DataFrame:
    """Return the movies whose records have conflicting titles or genre lists.

    These movies may differ between the rankings, which use the smallest title and all genres, and
    the stored catalog, which uses the latest record.
    """
    return (
        movies.groupBy("movie_id", "title", "genres")
        .agg(F.max("line_id").alias("line_id"))
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_versions"),
            F.min("title").alias("smallest_title"),
            max_by("title", "line_id").alias("last_title"),
            (F.min("genres") != F.max("genres")).alias("genres_differ"),
        )
        .filter("n_versions > 1")
    )
