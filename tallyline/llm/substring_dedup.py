"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

A byte is removed if it falls in a 50-byte window that also occurs in a document with a smaller
`doc_id`. Windows are matched against the original input and never cross document boundaries.
`passage_routing` partitions candidate passages so that identical windows land in the same shard.
They are then adjacent in the shard's suffix array, with a common prefix of at least the window
length. Hashes are used only for partitioning; duplicates are detected by comparing bytes.

Rows with a null `doc_id` are dropped. Rows that share a `doc_id` each produce a result and are not
deduplicated against each other, nor is a document deduplicated against itself. Nothing is removed
from null, empty or short texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tallyline.llm.batches import (
    flatten,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    unflatten,
)
from tallyline.llm.corpus import select_docs_with_id
from tallyline.llm.passage_routing import (
    ANCHOR_SCHEMA,
    PASSAGE_SCHEMA,
    ROUTE_SCHEMA,
    Block,
    Router,
)
from tallyline.llm.suffix_array import permuted_lcp_array, suffix_array

WINDOW_BYTES = 50
BLOCK_BYTES = 3 << 20
SHARD_BYTES = 2 << 20

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_text(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, maximal `removed` spans and `kept` bytes.

    Spans are UTF-8 byte offsets, so `kept` may contain partial characters. Block and shard sizes
    bound task memory and do not affect the result. A task may receive one small record from every
    block, so choose `block_bytes` to produce at most a few million blocks.
    """
    if window < 8:
        raise ValueError("a window must have at least 8 bytes")
    texts = select_docs_with_id(docs).withColumn("text", col("text").cast("binary"))
    n_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = n_bytes // block_bytes + 1
    router = Router(
        window, n_buckets=n_blocks // 4 + 1, crowded=shard_bytes // (2 * window)
    )

    # All three calls reuse the same shuffle output.
    def group_by_block():
        return assign_blocks(texts, n_blocks).groupBy("block")

    routes = (
        group_by_block()
        .applyInArrow(lambda rows: router.list_anchors(rows), ANCHOR_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda anchors: router.choose_routes(anchors), ROUTE_SCHEMA)
    )
    repeats = (
        group_by_block()
        .cogroup(routes.groupBy("origin"))
        .applyInArrow(
            lambda rows, routing: router.cut_passages(rows, routing), PASSAGE_SCHEMA
        )
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(
            lambda batches: (
                _find_repeated_spans(shard, window)
                for shard in _iter_shards(batches, shard_bytes)
            ),
            "origin long, start long, end long",
        )
    )
    return (
        group_by_block()
        .cogroup(repeats.groupBy("origin"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def assign_blocks(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Add a `block` column. The hash includes the text, since many rows may share a `doc_id`."""
    return texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer passages, already sorted by route and `doc_id`, into shards of about `shard_bytes`.

    If a route continues into the next shard, only the first occurrence of each of its passages is
    carried over, so duplicates cannot overflow a shard.
    """
    buffer = []
    remaining_bytes = shard_bytes
    last_shard = None
    for batch in batches:
        for rows in iter_slices(batch["passage"], shard_bytes // 8):
            if last_shard is not None and not buffer:
                route = batch["route"][rows.start].as_py()
                carryover = last_shard[
                    int(last_shard["route"].to_numpy().searchsorted(route)) :
                ]
                passage_ids = carryover["passage"].dictionary_encode().indices
                buffer.append(
                    carryover.take(np.unique(passage_ids, return_index=True)[1])
                )
            buffer.append(batch[rows])
            remaining_bytes -= len(flatten(batch["passage"][rows])[0])
            if remaining_bytes <= 0:
                yield (last_shard := pa.concat_batches(buffer))
                buffer, remaining_bytes = [], shard_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _find_repeated_spans(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans in a shard that also occur in earlier documents, as block offsets."""
    doc_ids = shard["doc_id"].to_numpy()
    passages = shard["passage"].dictionary_encode()
    passage_ids = passages.indices.to_numpy()
    data, offsets = flatten(passages.dictionary)
    owner_ids = np.full(len(passages.dictionary), doc_ids.max())
    np.minimum.at(owner_ids, passage_ids, doc_ids)
    earliest = _find_earliest_owners(data, offsets, owner_ids, window)

    # Add a sentinel after each passage's windows so that runs cannot span two passages.
    lengths = np.diff(offsets)[passage_ids] - window + 2
    row_offsets = lengths_to_offsets(lengths)
    is_repeat = earliest[concat_ranges(offsets[passage_ids], lengths)] < np.repeat(
        doc_ids, lengths
    )
    is_repeat[row_offsets[1:] - 1] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    )
    rows = row_offsets.searchsorted(run_starts, "right") - 1
    shift = shard["start"].to_numpy()[rows] - row_offsets[rows]
    spans = [
        shard["origin"].take(rows),
        run_starts + shift,
        run_ends + shift + window - 1,
    ]
    return pa.record_batch(spans, ["origin", "start", "end"])


def _find_earliest_owners(
    data: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, window: int
) -> np.ndarray:
    """For each window position, return the lowest `doc_id` whose passage fully contains it."""
    order = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp_array(data, order) < window).take(order)
    )
    window_owners = np.repeat(owner_ids, np.diff(offsets))
    tail_lengths = np.full(len(owner_ids), window - 1)
    window_owners[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = np.iinfo(
        np.int64
    ).max
    min_owner_ids = np.minimum.reduceat(window_owners.take(order), group_starts)
    window_owners[order] = np.repeat(
        min_owner_ids, np.diff(group_starts, append=len(order))
    )
    return window_owners


def _remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    """Merge a block's overlapping or adjacent spans and remove them from its documents."""
    block = Block(rows)
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy()
    ends = np.maximum.accumulate(repeats["end"].to_numpy())
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(block.row_at(starts)) > 0)
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = starts.searchsorted(block.offsets)
    output_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = block.offsets[block.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": unflatten(block.data[keep_mask], output_offsets),
        }
    )
