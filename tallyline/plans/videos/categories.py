"""Per-category video metrics over all snapshots, without deduplicating by video."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, when

from tallyline.functions.numbers import (
    finite_mean,
    format_mean,
    round_mean,
    weighted_mean,
)
from tallyline.operators.ranking import top_k

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def category_means(videos: DataFrame, *also_by: str) -> DataFrame:
    """Compute `n_lines` and `avg_rating` per `category`, including unrated videos (rating 0)."""
    return videos.groupBy("category", *also_by).agg(
        count("*").alias("n_lines"), finite_mean(col("rating")).alias("avg_rating")
    )


def merge_category_means(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `category_means` results, weighting each mean by its row count."""
    mean = weighted_mean(col("avg_rating"), col("n_lines"))
    grouped = left.unionByName(right).groupBy("category")
    return grouped.agg(F.sum("n_lines").alias("n_lines"), mean.alias("avg_rating"))


def top_categories(means: DataFrame, k: int) -> DataFrame:
    """Return the k top-rated rows of `category_means`, breaking ties by category ascending."""
    return top_k(means, [round_mean(col("avg_rating")).desc(), "category"], k)


def category_rating_means(videos: DataFrame) -> DataFrame:
    """Compute each category's mean rating with and without unrated videos (rating 0)."""
    rating = col("rating")
    return videos.groupBy("category").agg(
        count("*").alias("n_lines"),
        finite_mean(rating).alias("avg_rating"),
        format_mean(finite_mean(rating), 4).alias("avg_text"),
        count_if(rating == 0).alias("n_zero"),
        finite_mean(when(rating != 0, rating)).alias("avg_nonzero"),
    )


def approx_category_quantiles(videos: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate `QUANTILES` of rating and views per category, with rank error at most 1 / accuracy.

    Each task builds a small sketch per category, so even the largest category needs no full sort.
    """
    quantiles = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        videos.select("category", "rating", col("views").cast("double"))
        .selectExpr(
            "category", "stack(2, 'rating', rating, 'views', views) AS (measure, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("category", "measure")
        .agg(
            count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
