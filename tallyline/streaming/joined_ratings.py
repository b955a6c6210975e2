"""Point-in-time join of two streams: each rating with its movie's listing as of the delivery date.

Spark's built-in stream-stream join would need unbounded state, since a movie can arrive arbitrarily
late, and could not retract a row when a movie file lags behind the ratings. Both sides are therefore
persisted in tables, and each batch writes only the ratings that it inserts or updates.

New ratings are shuffled before the title is joined, and are stored and read clustered by movie.
Repeated titles are then adjacent and compress to almost nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_list,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from tallyline.operators.joins import (
    HotKeys,
    aggregate_by,
    make_key_filter,
    lookup_join,
)
from tallyline.operators.ranking import latest_per_key
from tallyline.sinks.tables import MergedTable
from tallyline.sources.layouts import MOVIES, RATINGS
from tallyline.streaming.job import StreamJob, is_batch_pending
from tallyline.workspace import checkpoint

_RATING_COLUMNS = ["line_id", "delivered_on", "user_id", "movie_id", "rating"]
_LISTING_COLUMNS = ["movie_id", "delivered_on", "title", "genres", "line_id"]


def keep_ratings_with_movies(
    lines: DataFrame, folder: str, movie_lines: DataFrame
) -> StreamJob:
    """Maintain the `result` table of all rating lines, enriched with movie title and genres.

    Both streams need a `line_id`, which archive streams provide. A rating is matched to its movie's
    latest listing on or before its delivery date (`status` "listed"), or else to the earliest one
    after it ("waited"). It is "unlisted" until a listing exists. Either stream may run ahead.
    """
    listings = MergedTable(
        lines.sparkSession,
        f"{folder}/listings",
        "movie_id string, delivered_on date, title string, genres array<string>, line_id bigint, "
        "batch_id bigint",
        lambda df: latest_per_key(
            df, _LISTING_COLUMNS[:2], [*_LISTING_COLUMNS[2:], "batch_id"]
        ),
    )
    joined = MergedTable(
        lines.sparkSession,
        f"{folder}/result",
        "line_id bigint, delivered_on date, user_id int, movie_id string, rating int, "
        "status string, title string, genres array<string>, batch_id bigint",
        lambda df: aggregate_by(df, "movie_id", _get_latest_versions),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(batch_df.withColumn("batch_id", lit(batch_id)))
        if is_batch_pending(listings, batch_id):
            listings.merge(incoming_df.filter("is_movie"), batch_id=batch_id)
        if not is_batch_pending(joined, batch_id):
            return
        listings_df = checkpoint(
            _group_listings_by_movie(
                listings.read_some(make_key_filter(incoming_df, "movie_id"))
            )
        )
        new_df = _join_listings(
            incoming_df.filter("NOT is_movie").select(*_RATING_COLUMNS), listings_df
        )
        changed_movies_df = listings_df.filter(
            array_contains("listings.batch_id", batch_id)
        )
        existing_df = lookup_join(
            joined.read_stored().select(*_RATING_COLUMNS), changed_movies_df, "movie_id"
        )
        updates_df = _resolve_listing(existing_df).filter(col("batch_id") == batch_id)
        inserts_df = _resolve_listing(new_df).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        joined.append(
            inserts_df.union(_get_latest_versions(updates_df)), batch_id=batch_id
        )

    ratings_df = RATINGS.valid(lines).selectExpr(*_RATING_COLUMNS, "false AS is_movie")
    movies_df = MOVIES.valid(movie_lines).selectExpr(
        *_LISTING_COLUMNS, "true AS is_movie"
    )
    combined_df = ratings_df.unionByName(movies_df, allowMissingColumns=True)
    return StreamJob(
        combined_df,
        process_batch,
        lambda: joined.read().drop("delivered_on", "batch_id"),
        folder,
    )


def _join_listings(ratings_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Deduplicate rating lines and left join each movie's `listings`, ordered by movie."""
    hot_keys = HotKeys.find(ratings_df, ["movie_id"])
    deduplicated_df = hot_keys.arrange(ratings_df).dropDuplicates(
        [*hot_keys.join_keys, "line_id"]
    )
    return hot_keys.join(deduplicated_df, listings_df, "left")


def _get_latest_versions(joined: DataFrame) -> DataFrame:
    """Return the latest version of each rating line. Input partitioned by movie is not shuffled."""
    keys = ["movie_id", "line_id"]
    value_columns = [column for column in joined.columns if column not in keys]
    return latest_per_key(joined, keys, value_columns, recency="batch_id").select(
        *joined.columns
    )


def _group_listings_by_movie(listings_df: DataFrame) -> DataFrame:
    """Collect each movie's `listings` into a sorted array. A movie has at most one per day."""
    listing = struct("delivered_on", "title", "genres", "batch_id")
    return listings_df.groupBy("movie_id").agg(
        sort_array(collect_list(listing)).alias("listings")
    )


def _resolve_listing(ratings_df: DataFrame) -> DataFrame:
    """Replace `listings` with the `status` and the fields of the applicable listing."""
    prior_listings = F.filter(
        "listings", lambda listing: listing["delivered_on"] <= col("delivered_on")
    )
    n_prior = array_size(prior_listings)
    status = (
        when(n_prior > 0, "listed").when(n_prior == 0, "waited").otherwise("unlisted")
    )
    listing = get("listings", greatest(n_prior - 1, lit(0)))
    listing_fields = (
        listing[name].alias(name) for name in ("title", "genres", "batch_id")
    )
    return ratings_df.select(*_RATING_COLUMNS, status.alias("status"), *listing_fields)
