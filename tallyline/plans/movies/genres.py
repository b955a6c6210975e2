"""Counts and summaries by genre. Genre comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    regexp_substr,
    sequence,
    substring,
)

from tallyline.functions.text import trimmed
from tallyline.operators.joins import Lookup, lookup_join
from tallyline.operators.ordering import number_rows
from tallyline.operators.pairs import pairs_within
from tallyline.operators.subtotals import union_grains
from tallyline.plans.movies.catalog import (
    movie_genres_with_first_flag,
    movie_genres,
    movie_titles,
)
from tallyline.plans.ratings.totals import (
    given,
    mean_rating,
    rating_totals,
    rating_total_aggregates,
)
from tallyline.workspace import checkpoint

UNKNOWN_DECADE = -1


def movie_genre_rows(movies: DataFrame) -> DataFrame:
    """Explode each movie record into one row per genre, with its 1-based position in the list."""
    return movies.select("line_id", "movie_id", posexplode("genres")).selectExpr(
        "line_id", "pos + 1 AS genre_no", "movie_id", "col AS genre"
    )


def genre_counts(movies: DataFrame, *also_by: str) -> DataFrame:
    """Count occurrences of each `genre` as `n`, including duplicates within and across records."""
    occurrences = movies.withColumn("genre", explode("genres"))
    return occurrences.groupBy("genre", *also_by).agg(count("*").alias("n"))


def reconcile_genre_counts(strict: DataFrame, loose: DataFrame) -> DataFrame:
    """Return the genres whose counts differ between two `genre_counts` results."""
    return (
        strict.withColumnRenamed("n", "strict_n")
        .join(loose.withColumnRenamed("n", "loose_n"), "genre", "full")
        .fillna(0)
        .withColumn("difference", col("loose_n") - col("strict_n"))
        .filter("difference != 0")
    )


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Compute the movie count and lift for each pair of co-occurring genres."""
    genres = checkpoint(movie_genres(movies))
    genre_sizes = genres.groupBy("genre").count()
    total_movies = genres.agg(count_distinct("movie_id").cast("double")).scalar()
    lift = col("n_movies") * total_movies / (col("n_a").cast("double") * col("n_b"))
    return (
        pairs_within(genres.toDF("group", "member"))
        .groupBy(col("a").alias("genre_a"), col("b").alias("genre_b"))
        .agg(count("*").alias("n_movies"))
        .join(genre_sizes.toDF("genre_a", "n_a"), "genre_a")
        .join(genre_sizes.toDF("genre_b", "n_b"), "genre_b")
        .select("genre_a", "genre_b", "n_movies", lift.alias("lift"))
    )


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each genre's mean rating and counts of movies, rated movies, ratings and raters."""
    genres = checkpoint(movie_genres(movies))
    return (
        genres.join(rating_totals(ratings), "movie_id", "left")
        .groupBy("genre")
        .agg(
            count("*").alias("n_movies"),
            count("n_ratings").alias("n_rated_movies"),
            *rating_total_aggregates(),
        )
        .join(_count_users_per_genre(genres, ratings), "genre", "left")
        .fillna(0, "n_users")
        .select(
            "genre", "n_movies", "n_rated_movies", "n_ratings", "n_users", mean_rating()
        )
    )


def _count_users_per_genre(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the exact distinct user count, `n_users`, for each `genre`.

    Genres are encoded in 64-bit bitmasks, most frequent first. A user's genres are the bitwise OR
    of their movies' masks, so about one row is shuffled per user instead of one per user and genre.
    """
    ranked_genres = number_rows(
        genres.groupBy("genre").count(), [desc("count"), "genre"], "number"
    )
    bit_positions = Lookup(
        ranked_genres.selectExpr(
            "genre", "number DIV 64 AS word", "int(number % 64) AS bit"
        )
    )
    movie_masks = (
        bit_positions.attach(genres, "genre")
        .groupBy("movie_id", "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    return (
        lookup_join(given(ratings), movie_masks, "movie_id")
        .groupBy("user_id", "word")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter("bit_get(mask, bit) = 1")
        .groupBy("word", "bit")
        .agg(count("*").alias("n_users"))
        .join(bit_positions.rows, ["word", "bit"])
    )


def genre_decade_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate movies and ratings by genre and release decade. Subtotals count each movie once."""
    decades = movie_titles(movies).select(
        "movie_id", _extract_decade(col("title")).alias("decade")
    )
    base_totals = checkpoint(
        movie_genres_with_first_flag(movies)
        .join(decades, "movie_id")
        .join(rating_totals(ratings), "movie_id", "left")
        .groupBy("genre", "decade", "is_first")
        .agg(count("*").alias("n_movies"), *rating_total_aggregates())
    )
    first_genre_totals = base_totals.filter("is_first")
    grains = {
        "genre_decade": base_totals.groupBy("genre", "decade"),
        "genre": base_totals.groupBy("genre"),
        "decade": first_genre_totals.groupBy("decade"),
        "all": first_genre_totals.groupBy(),
    }
    n_movies = coalesce(F.sum("n_movies"), lit(0)).alias("n_movies")
    return union_grains(grains, n_movies, *rating_total_aggregates()).select(
        "grain", "genre", "decade", "n_movies", "n_ratings", mean_rating()
    )


def _extract_decade(title: Column) -> Column:
    """Return the decade of a title's trailing year, e.g. `(1994)`, or `UNKNOWN_DECADE` if none."""
    year = regexp_substr(
        substring(trimmed(title), -6, 6), lit(r"(?<=\()[0-9]{4}(?=\))")
    )
    return coalesce(year.cast("int") - year.cast("int") % 10, lit(UNKNOWN_DECADE))
