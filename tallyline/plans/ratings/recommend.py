"""Recommend movies by popularity within each user's preferred genres.

Movies are ranked within each genre (`shelf`), including a catch-all genre for all movies. A movie's
popularity (`pull`) is its recency-weighted share of the genre's ratings. A user's affinity
(`taste`) for a genre reflects how many of their rated movies belong to it. A movie's score is the
maximum of affinity times popularity over its genres.

All users share the same ranking per genre, so the top k is exact without scoring the full catalog:
it is always among the first k movies of each genre that the user has not rated.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyline.operators.joins import HotKeys, Lookup, cluster_by, lookup_join
from tallyline.operators.ordering import running_totals
from tallyline.operators.ranking import check_k, top_k_per_group
from tallyline.plans.movies.catalog import movie_genres
from tallyline.plans.ratings.totals import given
from tallyline.session import shuffle_partitions
from tallyline.workspace import checkpoint, checkpoint_and_measure

# Sentinel for the catch-all genre. Real genre names are never empty, so it cannot collide.
ALL_GENRES = ""

# Demand and affinity are integers so that rankings do not depend on summation order.
NEW_RATING_WEIGHT = 1024
HALF_LIFE_DAYS = 90
# Affinity added per rated movie: the first is split among its genres, the second is for ALL_GENRES.
GENRE_AFFINITY_WEIGHT = 60
GLOBAL_AFFINITY_WEIGHT = 30
# Every user's initial affinity for ALL_GENRES, a cold-start fallback for users with few ratings.
BASE_AFFINITY = 300

_RANKS_PER_ROW = 10_000


def recommend_movies(
    movies: DataFrame, ratings: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Recommend k movies each user has not rated, using ratings delivered before the cutoff."""
    check_k(k)
    training = given(ratings).filter(col("delivered_on") < lit(cutoff))
    hot_users = HotKeys.find(training, ["user_id"])
    interactions = checkpoint(
        hot_users.gather(training)
        .groupBy("user_id", "movie_id")
        .agg(date_diff(lit(cutoff), F.min("delivered_on")).alias("age"))
    )
    rankings = checkpoint(
        _rank_within_genres(checkpoint(_build_genre_index(movies, interactions)))
    )
    affinities, metrics = checkpoint_and_measure(
        _prune_genre_affinities(
            _compute_genre_affinities(interactions, hot_users, rankings, k), rankings, k
        ),
        depth=F.max("depth"),
    )
    top_ranked = Lookup(rankings.filter(col("slot") <= (metrics["depth"] or 0)))
    # Union already-rated movies into the candidates with a null score to mark them for exclusion.
    rated = lookup_join(
        interactions.drop("age"),
        top_ranked.rows.select("movie_id").distinct(),
        "movie_id",
    )
    candidates = _generate_candidates(affinities, top_ranked).unionByName(
        rated, allowMissingColumns=True
    )
    unrated = (
        cluster_by(candidates, "user_id")
        .groupBy("user_id", "movie_id")
        .agg(F.max("score").alias("score"), expr("every(score IS NOT NULL) AS is_new"))
        .filter("is_new")
    )
    top_k = top_k_per_group(unrated, ["user_id"], [desc("score"), "movie_id"], k)
    return top_k.select("user_id", "place", "movie_id")


def _build_genre_index(movies: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return (`movie_id`, `shelf`, `weight`, `demand`) for rated movies.

    Each movie's weight is split among its genres.
    """
    decayed_weight = ceil(NEW_RATING_WEIGHT * 0.5 ** (col("age") / HALF_LIFE_DAYS))
    demand = checkpoint(
        interactions.groupBy("movie_id").agg(F.sum(decayed_weight).alias("demand"))
    )
    weight = ceil(
        GENRE_AFFINITY_WEIGHT / count("*").over(Window.partitionBy("movie_id"))
    )
    by_genre = (
        movie_genres(movies).toDF("movie_id", "shelf").withColumn("weight", weight)
    )
    catch_all_columns = {
        "shelf": lit(ALL_GENRES),
        "weight": lit(GLOBAL_AFFINITY_WEIGHT),
    }
    return by_genre.join(demand, "movie_id").unionByName(
        demand.withColumns(catch_all_columns)
    )


def _rank_within_genres(genre_index: DataFrame) -> DataFrame:
    """Normalize `demand` to `pull` and rank each genre's movies by it, descending, as `slot`."""
    totals = genre_index.groupBy("shelf").agg(expr("sum(weight * demand) AS total"))
    popularity = lookup_join(genre_index, totals, "shelf").selectExpr(
        "shelf", "movie_id", "weight", "weight * demand / total AS pull"
    )
    ranked = running_totals(
        popularity.withColumn("weakness", -col("pull")),
        "shelf",
        ["weakness", "movie_id"],
        {"slot": lit(1)},
    )
    return ranked.drop("weakness")


def _compute_genre_affinities(
    interactions: DataFrame, hot_users: HotKeys, rankings: DataFrame, k: int
) -> DataFrame:
    """Return (`user_id`, `shelf`, `taste`, `depth`) for the genres of each user's rated movies.

    Movies with the same genre profile share a `kind` hash. Ratings are shuffled by user with that
    hash instead of the profile, and are exploded into one row per genre only after the shuffle.
    """
    genre_entry = struct("shelf", "weight", (col("slot") <= 2 * k).alias("is_at_front"))
    profiles = checkpoint(
        rankings.groupBy("movie_id")
        .agg(sort_array(collect_list(genre_entry)).alias("stands"))
        .withColumn("kind", xxhash64("stands"))
    )
    rated = hot_users.gather(
        lookup_join(interactions, profiles.drop("stands"), "movie_id")
    )
    base_affinity = when(col("shelf") == ALL_GENRES, BASE_AFFINITY).otherwise(0)
    # How deep to scan a genre's ranking to cover k movies that the user has not rated.
    n_top_ranked = count_if("is_at_front")
    depth = k + when(n_top_ranked <= k, n_top_ranked).otherwise(count("*"))
    return (
        lookup_join(rated, profiles.drop("movie_id").distinct(), "kind")
        .select("user_id", inline("stands"))
        .groupBy("user_id", "shelf")
        .agg((F.sum("weight") + base_affinity).alias("taste"), depth.alias("depth"))
    )


def _prune_genre_affinities(
    affinities: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Keep the genres that can contribute to a user's top k, adding the minimum score `least`.

    A genre's first `depth` ranks contain at least k movies that the user has not rated, so the
    score at rank `depth` is a lower bound for the top k across all genres. Genres whose best score
    is below that bound are pruned. Only the top 2 * k ranks of each genre are read.
    """
    top_ranked = Lookup(
        rankings.filter(col("slot") <= 2 * k).select("shelf", "slot", "pull")
    )
    min_score = F.max(col("taste") * zeroifnull("pull")).over(
        Window.partitionBy("user_id")
    )
    bounded = top_ranked.attach(
        affinities.withColumn("slot", col("depth")), ["shelf", "slot"], "left"
    )
    bounded = bounded.select(
        "user_id", "shelf", "taste", "depth", min_score.alias("least")
    )
    return (
        lookup_join(bounded, top_ranked.rows.filter("slot = 1").drop("slot"), "shelf")
        .filter("taste * pull >= least")
        .drop("pull")
    )


def _generate_candidates(affinities: DataFrame, rankings: Lookup) -> DataFrame:
    """Return (`user_id`, `movie_id`, `score`) for every movie that could be in a user's top k."""
    chunk_starts = sequence(lit(1), "depth", lit(_RANKS_PER_ROW))
    chunks = affinities.withColumn("first", explode(chunk_starts))
    chunk_end = least(col("first") + _RANKS_PER_ROW - 1, "depth")
    # Repartition the extra chunks to avoid skew from users who rated much of the catalog.
    n_partitions = shuffle_partitions(affinities.sparkSession)
    extra_chunks = chunks.filter("first > 1").repartition(
        n_partitions, "user_id", "shelf", "first"
    )
    rebalanced = chunks.filter("first = 1").union(extra_chunks)
    user_ranks = rebalanced.withColumn("slot", explode(sequence("first", chunk_end)))
    return (
        rankings.attach(user_ranks, ["shelf", "slot"])
        .filter("taste * pull >= least")
        .selectExpr("user_id", "movie_id", "taste * pull AS score")
    )
