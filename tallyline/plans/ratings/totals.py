"""Per-movie rating aggregations. Duplicate and out-of-range ratings are included."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from tallyline.operators.ordering import running_totals
from tallyline.session import shuffle_partitions

STARS = range(1, 6)


def given(ratings: DataFrame) -> DataFrame:
    """Filter out rows with a null rating."""
    return ratings.filter("rating IS NOT NULL")


def rating_totals(ratings: DataFrame, *also_by: Column | str) -> DataFrame:
    """Compute `n_ratings` and `rating_sum` per rated `movie_id` and any extra grouping keys."""
    return (
        given(ratings)
        .groupBy("movie_id", *also_by)
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )


def rating_total_aggregates() -> list[Column]:
    """Return aggregate expressions that sum rating totals, defaulting to 0 for empty input."""
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_ratings", "rating_sum")
    ]


def mean_rating() -> Column:
    """Return the `avg_rating` expression for rating totals, null when there are no ratings."""
    return try_divide("rating_sum", "n_ratings").alias("avg_rating")


def movie_rating_spread(ratings: DataFrame) -> DataFrame:
    """Compute the 1-5 star counts, exact median and standard deviation for each movie.

    All statistics come from a histogram, so each movie needs only one row per distinct rating.
    """
    movie_window = Window.partitionBy("movie_id")
    rating = col("rating")
    n = col("n")
    n_ratings = col("n_ratings")
    histogram = (
        given(ratings)
        .groupBy("movie_id", "rating")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "n_up_to": F.sum(n).over(movie_window.orderBy("rating")),
                "n_ratings": F.sum(n).over(movie_window),
                "rating_sum": F.sum(n * rating.cast("double")).over(movie_window),
            }
        )
    )
    lower_median = F.min(when(2 * col("n_up_to") >= n_ratings, rating))
    upper_median = F.min(when(2 * col("n_up_to") > n_ratings, rating))
    sum_squared_deviations = F.sum(n * (rating - col("rating_sum") / n_ratings) ** 2)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, n).otherwise(0))

    return histogram.groupBy("movie_id", "n_ratings").agg(
        array(*(count_where(rating == stars) for stars in STARS)).alias("stars"),
        count_where(~rating.isin(*STARS)).alias("n_other"),
        ((lower_median.cast("double") + upper_median) / 2).alias("median_rating"),
        sqrt(sum_squared_deviations / n_ratings).alias("stddev_rating"),
    )


def movie_running_mean(ratings: DataFrame) -> DataFrame:
    """Compute each movie's running count and mean up to and including each timestamped rating."""
    timestamped = (
        given(ratings).select("line_id", "movie_id", "rated_at", "rating").dropna()
    )
    measures = {"n_so_far": lit(1), "sum_so_far": col("rating")}
    return running_totals(
        timestamped, "movie_id", ["rated_at", "line_id"], measures
    ).selectExpr(
        "line_id",
        "movie_id",
        "rated_at",
        "n_so_far",
        "sum_so_far / n_so_far AS mean_so_far",
    )


def approx_most_rated_movies(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find movies with at least `min_share` of all ratings using fixed-size sketches.

    Runs in one pass and shuffles only sketches. A frequent-items sketch with m entries has an error
    of at most 3.5 / m of the total, so the count error is below `min_share` / 4 of the total. Every
    movie that reaches `min_share` is returned, and no movie below half of it is.
    """
    sketch_size = math.ceil(16 / min_share)
    max_candidates = math.ceil(2 / min_share)
    # Merge in two stages so that no single task receives a sketch from every input partition.
    merge_bucket = spark_partition_id() % shuffle_partitions(ratings.sparkSession)
    return (
        given(ratings)
        .select("movie_id", merge_bucket.alias("lane"))
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(movie_id, {sketch_size}) AS sketch"),
            count("*").alias("n"),
        )
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no rows.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "n_total"
        )
        .toDF("movie_id", "n_ratings", "n_total")
        .filter(col("n_ratings") >= 0.75 * min_share * col("n_total"))
    )
