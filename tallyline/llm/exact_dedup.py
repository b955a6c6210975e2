"""Skew-aware exact deduplication that keeps very frequent texts out of the shuffle.

Texts are duplicates if they are identical after collapsing each whitespace run to one space. The
row with the smallest `doc_id` in each group is kept. Misra-Gries summaries find the hot digests
that would overload a task, and an exact count confirms them. The ids to keep for these digests are
broadcast, so their duplicates are resolved map-side. Only infrequent digests are shuffled.

Null and empty texts are equal. A null `doc_id` sorts last. If several rows in a group share the
smallest id, exactly one of them is kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from tallyline.llm.corpus import WHITE_SPACE, sanitized_text
from tallyline.session import shuffle_partitions
from tallyline.workspace import checkpoint, materialize_to_parquet

MIN_COUNTERS = 1024
# Enough counters that any shuffled digest fills less than a quarter of a partition.
COUNTERS_PER_PARTITION = 4


def find_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary SHA-256 `digest` per row."""
    # Materializing makes the serial numbers stable, so they can break ties on the smallest id.
    serial = monotonically_increasing_id().alias("serial")
    digests = materialize_to_parquet(docs.select("doc_id", text_digest(), serial))
    keep_serial = expr("min(struct(doc_id IS NULL, doc_id, serial)).serial AS winner")
    marked = _marked(digests, find_frequent_digests(digests, n_counters, keep_serial))
    frequent_rows = marked.filter("group_size IS NOT NULL").selectExpr(
        "doc_id", "keep_id", "group_size", "serial = winner AS kept", "digest"
    )
    window = _digest_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_rows = marked.filter("group_size IS NULL").select(
        "doc_id",
        F.min("doc_id").over(window).alias("keep_id"),
        count("*").over(window).alias("group_size"),
        (row_number().over(_digest_window()) == 1).alias("kept"),
        "digest",
    )
    return infrequent_rows.unionByName(frequent_rows)


def drop_exact_duplicates(docs: DataFrame, n_counters: int | None = None) -> DataFrame:
    """Keep one row per distinct normalized text, preserving all columns."""
    frequent = find_frequent_digests(
        materialize_to_parquet(docs.select("doc_id", text_digest())), n_counters
    )
    rows = docs.select("doc_id", text_digest(), struct("*").alias("row"))
    candidates = _marked(rows, frequent).filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    # Spark keeps only the first row per digest in each task before shuffling for this window.
    ranked = candidates.withColumn("place", row_number().over(_digest_window()))
    return ranked.filter("place = 1").select("row.*")


def text_digest() -> Column:
    """Return the SHA-256 of the whitespace-normalized text as the `digest` column."""
    # Skip single spaces: they are already normalized, and matching them would dominate runtime.
    normalized = regexp_replace(
        sanitized_text(), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return unhex(sha2(normalized, 256)).alias("digest")


def find_frequent_digests(
    digests: DataFrame, n_counters: int | None = None, *aggregates: Column
) -> DataFrame:
    """Find the digests that account for more than 1 / (n_counters + 1) of all rows.

    Returns at most `n_counters` rows with `digest`, `keep_id`, `group_size` and any extra
    per-digest `aggregates`. The input is scanned three times.
    """
    n_counters = n_counters or max(
        MIN_COUNTERS, COUNTERS_PER_PARTITION * shuffle_partitions(digests.sparkSession)
    )
    # Merge the summaries by summing them and keeping the largest counters (Agarwal et al. 2012).
    candidates = (
        digests.select("digest")
        .mapInArrow(
            lambda batches: _misra_gries(batches, n_counters), "digest binary, n long"
        )
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "digest")
        .limit(n_counters)
    )
    return checkpoint(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            *aggregates,
        )
        .filter(col("group_size") > digests.count() // (n_counters + 1))
    )


def _misra_gries(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Count digests, decrementing all counters after each batch so at most `n_counters` remain."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "n": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        totals = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        totals = totals.aggregate([("n", "sum")])
        counts = totals["n_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
        summary = pa.table([totals["digest"], counts], schema=summary.schema).filter(
            counts > 0
        )
    yield from summary.to_batches()


def _marked(df: DataFrame, frequent_digests: DataFrame) -> DataFrame:
    return df.join(broadcast(frequent_digests), "digest", "left")


def _digest_window():
    return Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
