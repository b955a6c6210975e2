"""Joins of individual rating records with the catalog. Ids compare as strings: `01` is not `1`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyline.operators.joins import Lookup, lookup_join
from tallyline.plans.movies.catalog import titles_in_genre
from tallyline.workspace import checkpoint


def genre_movies_with_ratings(
    movies: DataFrame, ratings: DataFrame, genre: str
) -> DataFrame:
    """Left join a genre's movies with their ratings. Unrated movies get one null-padded row.

    A direct outer join would shuffle all ratings by movie. Instead, this inner joins the ratings
    with a movie lookup and then unions in the unrated movies.
    """
    genre_lookup = Lookup(titles_in_genre(movies, genre))
    rated = checkpoint(
        genre_lookup.attach(ratings, "movie_id").selectExpr(
            "movie_id", "line_id AS rating_line_id", "title", "user_id", "rating"
        )
    )
    unrated = genre_lookup.rows.join(
        rated.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    return rated.unionByName(unrated, allowMissingColumns=True)


def ratings_of_genre(movies: DataFrame, ratings: DataFrame, genre: str) -> DataFrame:
    """Filter the rating records to movies in `genre`, without introducing duplicates."""
    genre_movie_ids = titles_in_genre(movies, genre).select("movie_id")
    return lookup_join(ratings, genre_movie_ids, "movie_id", "left_semi")


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize ratings per movie id missing from the catalog. The rankings drop these ratings."""
    return (
        lookup_join(
            ratings, movies.select("movie_id").distinct(), "movie_id", "left_anti"
        )
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("user_id").alias("n_users"),
            F.min("delivered_on").alias("first_delivered_on"),
        )
    )
