"""Streaming top-k of a genre's movies by mean rating, with work proportional to the batch size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyline.defaults import GENRE, TOP_MOVIES
from tallyline.operators.joins import Lookup, make_key_filter
from tallyline.operators.ranking import check_k, top_k
from tallyline.plans.movies.catalog import titles_in_genre
from tallyline.plans.ratings.totals import (
    mean_rating,
    rating_totals,
    rating_total_aggregates,
)
from tallyline.sinks.tables import MergedTable, StoredTable
from tallyline.sources.layouts import RATINGS
from tallyline.streaming.job import StreamJob, is_batch_pending
from tallyline.workspace import checkpoint

# Shortlist size as a multiple of k.
SHORTLIST_FACTOR = 10

_TOTALS_SCHEMA = "movie_id string, title string, n_ratings bigint, rating_sum bigint"


def keep_top_movies(
    lines: DataFrame,
    folder: str,
    movies: DataFrame,
    k: int = TOP_MOVIES,
    genre: str = GENRE,
) -> StreamJob:
    """Maintain a genre's k highest-rated movies in the `result` table as rating files arrive.

    A rating counts if `movies` lists its movie under the genre when it arrives. The `totals` table
    covers all such movies, so one that drops out of the top k can re-enter. `shortlist` is always a
    prefix of their ranking; all totals are re-ranked only when it falls below k entries.
    """
    check_k(k)
    spark = lines.sparkSession
    title_lookup = Lookup(titles_in_genre(movies, genre))
    totals = MergedTable(
        spark,
        f"{folder}/totals",
        _TOTALS_SCHEMA,
        lambda df: df.groupBy("movie_id", "title").agg(*rating_total_aggregates()),
    )
    shortlist = StoredTable(spark, f"{folder}/shortlist", _TOTALS_SCHEMA)
    schema = "movie_id string, title string, n_ratings bigint, avg_rating double"
    result = StoredTable(spark, f"{folder}/result", schema)
    sort_keys = [-mean_rating(), col("movie_id")]

    def compute_shortlist(changed_df: DataFrame) -> DataFrame:
        shortlist_df = shortlist.read()
        if cutoff := shortlist_df.agg(F.max(struct(*sort_keys))).first()[0]:
            # Totals only grow, so the row with the most ratings is the latest.
            latest_totals = F.max(struct("n_ratings", "rating_sum")).alias("newest")
            candidates_df = checkpoint(
                shortlist_df.union(
                    totals.read_some(make_key_filter(changed_df, "movie_id"))
                )
                .groupBy("movie_id", "title")
                .agg(latest_totals)
                .select("movie_id", "title", "newest.*")
                .filter(struct(*sort_keys) <= struct(*map(lit, cutoff)))
            )
            if candidates_df.count() >= k:
                return top_k(candidates_df, sort_keys, SHORTLIST_FACTOR * k)
        return top_k(totals.read(), sort_keys, SHORTLIST_FACTOR * k)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = checkpoint(
            title_lookup.attach(checkpoint(rating_totals(batch_df)), "movie_id")
        )
        if is_batch_pending(totals, batch_id):
            totals.merge(changed_df, batch_id=batch_id)
        if is_batch_pending(shortlist, batch_id):
            shortlist.replace(compute_shortlist(changed_df), batch_id=batch_id)
        top_movies_df = top_k(shortlist.read(), sort_keys, k)
        result.replace(
            top_movies_df.select("*", mean_rating()).drop("rating_sum"),
            batch_id=batch_id,
        )

    return StreamJob(
        RATINGS.valid(lines).select("movie_id", "rating"),
        process_batch,
        result.read,
        folder,
    )
