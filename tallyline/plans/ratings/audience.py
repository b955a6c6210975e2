"""Genre audience and user retention metrics. A rating counts once for each genre of its movie."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    months_between,
    posexplode,
    struct,
)

from tallyline.functions.dates import utc_month
from tallyline.operators.joins import HotKeys, lookup_join
from tallyline.plans.movies.catalog import genre_combinations
from tallyline.plans.ratings.totals import given, rating_total_aggregates
from tallyline.workspace import checkpoint

# HyperLogLog sketches of 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def user_favorite_genres(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each user's most-rated genre, with its mean rating and share of the user's ratings.

    Ties are broken by higher mean, then by genre name ascending. Ratings are aggregated by user and
    genre combination, and exploded into single genres only after the last shuffle. Few ratings
    share both keys, so they are repartitioned into tasks of bounded size before aggregation.
    """
    combinations = checkpoint(genre_combinations(movies))
    hot_users = HotKeys.find(given(ratings), ["user_id"])
    totals = checkpoint(
        hot_users.gather(
            lookup_join(given(ratings), combinations.drop("genres"), "movie_id")
        )
        .groupBy("user_id", "combination")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )
    genre_totals = (
        lookup_join(totals, combinations.drop("movie_id").distinct(), "combination")
        .repartition(hot_users.n_tasks, "user_id")
        .select("*", posexplode("genres").alias("position", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            *rating_total_aggregates(),
            expr("sum(if(position = 0, n_ratings, 0)) AS n_lines")
        )
    )
    sort_key = struct(-col("n_ratings"), -col("rating_sum"), "genre")
    return (
        genre_totals.groupBy("user_id")
        .agg(
            min_by(struct("genre", "n_ratings", "rating_sum"), sort_key).alias(
                "favorite"
            ),
            F.sum("n_lines").alias("n_lines"),
        )
        .select("user_id", "favorite.*", "n_lines")
        .selectExpr(
            "user_id",
            "genre",
            "n_ratings",
            "rating_sum / n_ratings AS avg_rating",
            "n_ratings / n_lines AS share",
        )
    )


def approx_genre_audience(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate the number of distinct users rating each genre, per UTC month and cumulatively.

    Each rating is added to a single sketch, keyed by month and genre combination. The per-genre
    and cumulative counts are computed by merging those sketches.
    """
    combinations = checkpoint(genre_combinations(movies))
    genres = combinations.select(
        "combination", explode("genres").alias("genre")
    ).distinct()
    monthly_sketches = (
        lookup_join(given(ratings), combinations.drop("genres"), "movie_id")
        .filter("rated_at IS NOT NULL")
        .groupBy("combination", utc_month("rated_at").alias("month_start"))
        .agg(hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
        .join(genres, "combination")
        .groupBy("genre", "month_start")
        .agg(hll_union_agg("users").alias("users"))
    )
    cumulative = hll_union_agg("users").over(
        Window.partitionBy("genre").orderBy("month_start")
    )
    return monthly_sketches.select(
        "genre",
        "month_start",
        hll_sketch_estimate("users").alias("n_users"),
        hll_sketch_estimate(cumulative).alias("n_users_to_date"),
    )


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the UTC month of a user's first rating.

    Each task aggregates a user's ratings into a set of months. The set is bounded, since ten-digit
    epoch seconds span fewer than 4,000 months.
    """
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return (
        given(ratings)
        .groupBy("user_id")
        .agg(collect_set(utc_month("rated_at")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("n_active"))
        .select(
            "cohort_month",
            F.round(months_between("month", "cohort_month"))
            .cast("int")
            .alias("months_since"),
            cohort_size.alias("cohort_size"),
            "n_active",
            (col("n_active") / cohort_size).alias("retention"),
        )
    )
