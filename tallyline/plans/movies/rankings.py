"""Mean ratings and rankings of movies.

Ratings are aggregated before being joined with the catalog, so popular movies do not skew the
joins. Ties are always broken by ascending movie id, compared as a string.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lag, when

from tallyline.functions.dates import utc_month
from tallyline.functions.numbers import format_ratio
from tallyline.operators.ordering import number_rows
from tallyline.operators.ranking import top_k, top_k_per_group
from tallyline.plans.movies.catalog import genre_titles, movie_titles
from tallyline.plans.ratings.totals import mean_rating, rating_totals
from tallyline.workspace import checkpoint_and_measure


def top_movies(candidates: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Return the top k candidates by `avg_rating`, computed from their `rating_totals`.

    A single rating is enough to qualify.
    """
    rated = candidates.join(totals, "movie_id").select("*", mean_rating())
    return top_k(rated, [desc("avg_rating"), "movie_id"], k)


def movie_rating_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each catalog movie's rating count and mean, also formatted to one decimal place."""
    avg_text = format_ratio(col("rating_sum"), col("n_ratings"), 1)
    return (
        movie_titles(movies)
        .join(rating_totals(ratings), "movie_id", "left")
        .fillna(0, "n_ratings")
        .select(
            "movie_id", "title", "n_ratings", mean_rating(), avg_text.alias("avg_text")
        )
    )


def top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return the k highest-rated movies per genre that have at least `min_ratings` ratings."""
    totals = rating_totals(ratings).filter(col("n_ratings") >= min_ratings)
    rated = genre_titles(movies).join(totals, "movie_id").select("*", mean_rating())
    return top_k_per_group(
        rated, ["genre"], [desc("avg_rating"), "movie_id"], k
    ).select("genre", "movie_id", "place", "title", "n_ratings", "avg_rating")


def weighted_movie_ranking(
    movies: DataFrame, ratings: DataFrame, weight: int = 25
) -> DataFrame:
    """Rank all rated movies by Bayesian average, adding `weight` pseudo-ratings at the global mean.

    This prevents a movie with one perfect rating from outranking one with thousands of good ones.
    """
    rated, metrics = checkpoint_and_measure(
        movie_titles(movies).join(rating_totals(ratings), "movie_id"),
        mean=F.sum("rating_sum") / F.sum("n_ratings"),
    )
    prior_sum = weight * (metrics["mean"] or 0.0)
    score = (col("rating_sum") + prior_sum) / (col("n_ratings") + weight)
    scored = rated.select("movie_id", "title", "n_ratings", score.alias("score"))
    return number_rows(scored, [desc("score"), "movie_id"], "place")


def monthly_movie_chart(
    movies: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return the k most-rated movies per UTC month, with their rank in the previous month."""
    totals = rating_totals(ratings, utc_month("rated_at").alias("month_start"))
    with_titles = totals.filter("month_start IS NOT NULL").join(
        movie_titles(movies), "movie_id"
    )
    chart = top_k_per_group(
        with_titles, ["month_start"], [desc("n_ratings"), "movie_id"], k
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month_start")
    charted_last_month = lag("month_start").over(movie_window) == add_months(
        "month_start", -1
    )
    return chart.select(
        "month_start",
        "movie_id",
        "place",
        "title",
        "n_ratings",
        mean_rating(),
        when(charted_last_month, lag("place").over(movie_window)).alias(
            "previous_place"
        ),
    )
