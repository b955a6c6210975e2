"""Exact item-item similarity between movies, based on audience overlap."""

from pyspark.sql import DataFrame

from tallyline.operators.cooccurrence import nearest_items
from tallyline.operators.joins import cluster_by
from tallyline.plans.ratings.totals import given
from tallyline.workspace import checkpoint


def similar_movies(ratings: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """Return each movie's k nearest neighbors by the Jaccard similarity of their audiences.

    Only pairs with at least `min_shared` users in common qualify; ties go to the lexicographically
    smaller id. All users are treated equally. Compute cost is quadratic in a user's number of
    movies, but the row count is not.
    """
    by_user = cluster_by(given(ratings), "user_id")
    baskets = checkpoint(
        by_user.selectExpr("user_id AS basket", "movie_id AS item").distinct()
    )
    neighbors = nearest_items(baskets, k, min_shared)
    return neighbors.withColumnsRenamed({"item": "movie_id", "other": "other_movie_id"})
