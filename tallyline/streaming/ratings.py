"""Streaming jobs that deduplicate incoming ratings and aggregate them by genre and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    date_diff,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyline.defaults import MAX_DAYS_LATE
from tallyline.functions.dates import SECONDS_PER_DAY, utc_date
from tallyline.functions.numbers import parse_count
from tallyline.operators.joins import make_key_filter
from tallyline.plans.movies.catalog import movie_genres
from tallyline.plans.ratings.totals import (
    given,
    mean_rating,
    rating_totals,
    rating_total_aggregates,
)
from tallyline.sinks.tables import MergedTable, StoredTable
from tallyline.sources.layouts import RATINGS
from tallyline.streaming.job import StreamJob, is_batch_pending
from tallyline.workspace import checkpoint, checkpoint_and_measure

QUARANTINE_SCHEMA = "table_name string, line string, n_fields int, reason string"
LATE_SCHEMA = "delivered_on date, line string"

_DEDUP_KEYS = ["user_id", "movie_id", "rating", "extra"]
_NULL_TIMESTAMP_PARTITIONS = 16


def keep_distinct_ratings(lines: DataFrame, folder: str) -> StreamJob:
    """Append deduplicated rating records to `result` and malformed lines to `quarantine`.

    Duplicates can arrive arbitrarily late, so records are checked against the table itself rather
    than a state store that would have to copy it. The table is partitioned by the week in `extra`,
    which duplicates share, or by a hash when `extra` is not a timestamp. Each batch reads only the
    partitions it touches, and shuffles only the stored records that pass its key filter.
    """
    spark = lines.sparkSession
    fallback_partition = -1 - pmod(
        xxhash64(*_DEDUP_KEYS), lit(_NULL_TIMESTAMP_PARTITIONS)
    )
    week = coalesce(
        floor(parse_count(col("extra")) / (7 * SECONDS_PER_DAY)), fallback_partition
    )
    records = StoredTable(
        spark,
        f"{folder}/result",
        "user_id int, movie_id string, rating int, extra string",
        week,
    )
    quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, metrics = checkpoint_and_measure(
            RATINGS.flagged(batch_df).select(*_DEDUP_KEYS, "fault"),
            weeks=collect_set(week),
        )
        if is_batch_pending(quarantine, batch_id):
            malformed_df = incoming_df.filter("fault IS NOT NULL").hint("rebalance")
            quarantine.append(malformed_df.select("fault.row.*"), batch_id=batch_id)
        if is_batch_pending(records, batch_id):
            valid_df = incoming_df.filter("fault IS NULL").drop("fault")
            stored_df = make_key_filter(valid_df, _DEDUP_KEYS)(
                records.read_stored(metrics["weeks"])
            )
            records.append(_find_new_records(valid_df, stored_df), batch_id=batch_id)

    return StreamJob(lines.select("line"), process_batch, records.read, folder)


def _find_new_records(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return distinct incoming records not yet stored, using one shuffle and null-safe equality."""
    return (
        incoming_df.withColumn("is_stored", lit(False))
        .unionByName(stored_df.withColumn("is_stored", lit(True)))
        .groupBy(*_DEDUP_KEYS)
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def keep_daily_genre_ratings(
    lines: DataFrame, folder: str, movies: DataFrame, max_days_late: int = MAX_DAYS_LATE
) -> StreamJob:
    """Maintain the rating count and mean per UTC day and genre in `result`.

    Lines delivered more than `max_days_late` days after their event date go to the `late` table
    instead. Unlike with a watermark, lateness depends only on the line, not on batch boundaries.
    """
    spark = lines.sparkSession
    genres_df = checkpoint(movie_genres(movies))
    daily_totals = MergedTable(
        spark,
        f"{folder}/result",
        "rated_on date, genre string, n_ratings bigint, rating_sum bigint",
        lambda df: df.groupBy("rated_on", "genre").agg(*rating_total_aggregates()),
    )
    late_table = StoredTable(spark, f"{folder}/late", LATE_SCHEMA)
    is_late = date_diff("delivered_on", "rated_on") > max_days_late

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Give each late line its own group so that a single aggregation feeds both tables.
        late_line = struct("delivered_on", "line", monotonically_increasing_id())
        flagged_df = batch_df.withColumn("late", when(is_late, late_line))
        totals_df = checkpoint(rating_totals(flagged_df, "rated_on", "late"))
        if is_batch_pending(late_table, batch_id):
            late_df = totals_df.filter("late IS NOT NULL").select(
                "late.delivered_on", "late.line"
            )
            late_table.append(late_df.hint("rebalance"), batch_id=batch_id)
        if is_batch_pending(daily_totals, batch_id):
            on_time_df = totals_df.filter("late IS NULL AND rated_on IS NOT NULL")
            daily_totals.merge(
                on_time_df.join(genres_df, "movie_id"), batch_id=batch_id
            )

    def read_result() -> DataFrame:
        return daily_totals.read().select(
            "rated_on", "genre", "n_ratings", mean_rating()
        )

    ratings_df = given(RATINGS.valid(lines)).select(
        "delivered_on",
        "line",
        "movie_id",
        "rating",
        utc_date("rated_at").alias("rated_on"),
    )
    return StreamJob(ratings_df, process_batch, read_result, folder)
