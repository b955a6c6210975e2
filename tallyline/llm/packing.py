"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The whole corpus is treated as a single bin-packing problem. Spark computes a histogram of piece
lengths, `bin_packing` plans the sequences from it, and each piece is mapped to a slot in the plan
by its rank among pieces of the same length. The sizes of the histogram and the plan are bounded by
the sequence length.

Every row is packed, whether its `doc_id` is null, duplicated or unique. A document with no token
ids yields only the end token. Pieces of equal length are ordered by their values alone, so slot
assignment is deterministic across task retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyline.llm.batches import lengths_to_offsets
from tallyline.llm.bin_packing import BinGroup, plan_bins
from tallyline.llm.bpe import ID_TYPE, count_ids
from tallyline.llm.corpus import eval_once, index_range
from tallyline.session import shuffle_partitions
from tallyline.workspace import materialize_to_parquet

SEQUENCE_TOKENS = 2048
END_ID = 0

_BUCKETS_PER_PARTITION = 8


def split_into_pieces(
    encoded_df: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Append `end_id` to each row's `ids` and split rows longer than `capacity` into pieces.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Only the first piece of a document can
    be shorter than `capacity`.
    """

    def split_ids(ids: Column) -> Column:
        n_ids = count_ids(ids)
        shortfall = pmod(-n_ids, lit(capacity))

        def build_piece(boundary: Column, index: Column) -> Column:
            start = greatest(boundary - shortfall, lit(0))
            length = boundary + capacity - shortfall - start
            piece_ids = substring(
                ids, start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            )
            fields = {
                "piece": index,
                "start": start,
                "length": length,
                "ids": piece_ids,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(index_range(n_ids, capacity), build_piece)

    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(np.array(end_id, ID_TYPE).tobytes())
    )
    return encoded_df.select("doc_id", inline(eval_once(terminated_ids, split_ids)))


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` by its `length`. Both are 0-based and gapless.

    Existing columns with these names are replaced. All others are preserved and must be sortable.
    Raises ValueError if any length is null or not between 1 and `capacity`.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    staged_df = materialize_to_parquet(input_df).select(
        "length", struct("*").alias("row")
    )
    is_valid = col("length").between(1, capacity)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        staged_df.groupBy(when(is_valid, col("length"))).count().collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count

    slot = _rank_to_slot(plan_bins(histogram, capacity), col("rank"))
    return (
        _rank_by_length(staged_df, histogram)
        .select("row", slot.alias("slot"))
        .select("row.*", "slot.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _rank_by_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add `rank`, a global 0-based row number ordered by ascending length.

    Frequent lengths are salted into several buckets (`lane`) to avoid skew, each a fraction of a
    partition. There is at most one bucket per length plus a few per partition, so the bucket
    offsets are small enough to broadcast.
    """
    bucket_size = histogram.sum() // (
        _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    n_buckets = from_json(
        lit(str((histogram // (bucket_size + 1) + 1).tolist())), "array<int>"
    )
    salted_df = df.withColumn("draw", xxhash64("row")).withColumn(
        "lane", pmod("draw", get(n_buckets, col("length").cast("int")))
    )
    buckets = salted_df.groupBy("length", "lane").count().toArrow()
    buckets = buckets.sort_by([("length", "ascending"), ("lane", "ascending")])
    buckets = buckets.append_column(
        "n_before", [lengths_to_offsets(buckets["count"].to_numpy())[:-1]]
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw", "row")
    )
    return (
        salted_df.withColumn("in_lane", rank_in_bucket)
        .join(broadcast(df.sparkSession.createDataFrame(buckets)), ["length", "lane"])
        .selectExpr("row", "n_before + in_lane - 1 AS rank")
    )


def _rank_to_slot(plan: list[BinGroup], rank: Column) -> Column:
    """Map a piece's rank to its `sequence_id` and `offset` in the packing plan."""
    runs, first_sequence = [], 0
    for bin_group in plan:
        offset = 0
        for length, n_per_bin in bin_group.contents:
            runs.append(
                (length, first_sequence, offset, n_per_bin, n_per_bin * bin_group.count)
            )
            offset += length * n_per_bin
        first_sequence += bin_group.count
    lengths, sequences, offsets, n_per_bin, n_slots = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_ranks = lengths_to_offsets(n_slots)

    @arrow_udf("sequence_id long, offset long")
    def look_up_slots(ranks: pa.Array) -> pa.Array:
        run = first_ranks.searchsorted(ranks.to_numpy(), "right") - 1
        bin_idx, slot_idx = np.divmod(
            ranks.to_numpy() - first_ranks[run], n_per_bin[run]
        )
        slots = [sequences[run] + bin_idx, offsets[run] + slot_idx * lengths[run]]
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    return look_up_slots(rank)
