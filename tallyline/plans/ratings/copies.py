"""Detect near-duplicate accounts by comparing the sets of movies they rated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyline.operators import minhash
from tallyline.operators.joins import Lookup, cluster_by, lookup_join
from tallyline.operators.pairs import pairs_between
from tallyline.plans.ratings.totals import given
from tallyline.workspace import checkpoint

N_BANDS = 32
HASHES_PER_BAND = 6


def approx_similar_raters(
    ratings: DataFrame, min_movies: int = 10, min_similarity: float = 0.7
) -> DataFrame:
    """Find user pairs whose sets of rated movies meet a Jaccard similarity threshold.

    Reported metrics are exact, but candidate pairs come from MinHash LSH, which misses about one
    in 50 pairs at a similarity of 0.7, and more at lower thresholds. Accounts with identical sets
    are deduplicated before comparison, with the lowest user id as their representative.
    """
    by_user = cluster_by(given(ratings), "user_id")
    movie_sets = checkpoint(
        by_user.selectExpr("user_id AS set_id", "movie_id AS element").distinct()
    )
    active_users = checkpoint(
        movie_sets.groupBy("set_id")
        .agg(
            count("*").alias("size"),
            minhash.fingerprint("element").alias("fingerprint"),
        )
        .filter(col("size") >= min_movies)
    )
    duplicate_groups = Lookup(
        active_users.groupBy("fingerprint", "size")
        .agg(F.min("set_id").alias("original"), count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    memberships = duplicate_groups.attach(
        active_users, ["fingerprint", "size"], "left"
    ).selectExpr("coalesce(original, set_id) AS group", "set_id AS member")
    representatives = memberships.filter("member = group").selectExpr(
        "member AS set_id"
    )
    distinct_sets = checkpoint(lookup_join(movie_sets, representatives, "set_id"))

    candidates = minhash.candidate_pairs(distinct_sets, N_BANDS, HASHES_PER_BAND)
    group_pairs = (
        minhash.exact_similarity(candidates, distinct_sets)
        .filter(col("similarity") >= min_similarity)
        .union(duplicate_groups.rows.select("original", "original", "size", lit(1.0)))
        .toDF("group_a", "group_b", "n_shared", "similarity")
    )
    user_pairs = pairs_between(memberships, group_pairs)
    return user_pairs.selectExpr("a AS user_a", "b AS user_b", "n_shared", "similarity")
