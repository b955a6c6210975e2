"""Compare documents within bounded-size tiles without materializing a row per pair.

A tile is the set of rows with the same `tile` value. Each row has a `doc_id`, its current
`component` and its bucket's `probe`. Rows flagged `on_left` are compared with rows flagged
`on_right` from a different component. Signatures are compared first, so text is only fetched for
documents that have a candidate match.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.batches import SLICE_BYTES, flatten, run_offsets, rebatch_by_key
from tallyline.llm.hamming import are_within_distance
from tallyline.llm.shingles import N_CHUNKS, ShingleSets
from tallyline.operators.joins import lookup_join, salted_join
from tallyline.workspace import materialize_to_parquet

_PAIR_BATCH_SIZE = 1 << 14


def confirmed_links(
    tiles: DataFrame, signed: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return edges (`source`, `target`) linking the components of all similar pairs in the tiles.

    `signed` provides the `signature` and `n_shingles` for each `doc_id`, and `texts` provides its
    `text`. Each tile produces fewer edges than it has rows.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_pairs(batch, percent):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_offsets = run_offsets(batch["tile"].to_numpy())
            slice_offsets = run_offsets(
                flatten(batch["text"])[1][tile_offsets[:-1]] // SLICE_BYTES
            )
            for start, stop in pairwise(tile_offsets[slice_offsets]):
                yield _find_spanning_edges(batch[start:stop], percent)

    members = salted_join(materialize_to_parquet(tiles), signed, "doc_id")
    candidates = materialize_to_parquet(
        _partition_by_tile(members).mapInArrow(filter_candidates, members.schema)
    )
    candidate_texts = lookup_join(
        texts, candidates.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    tiled_texts = _partition_by_tile(salted_join(candidates, candidate_texts, "doc_id"))
    return materialize_to_parquet(
        tiled_texts.mapInArrow(verify_pairs, "source long, target long")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")


def _iter_candidate_pairs(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs that pass the size and signature filters, sorted by left index."""
    sizes, components, probes, on_left, on_right = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("n_shingles", "component", "probe", "on_left", "on_right")
    )
    signatures = batch["signature"].flatten().to_numpy().reshape(-1, N_CHUNKS)
    for start, stop in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
        left_rows, right_rows = (
            start + side[start:stop].nonzero()[0] for side in (on_left, on_right)
        )
        block_size = _PAIR_BATCH_SIZE // (len(right_rows) + 1) + 1
        for block_start in range(0, len(left_rows), block_size):
            left_block = left_rows[block_start : block_start + block_size, None]
            left_pos, right_pos = np.nonzero(
                (components[left_block] != components[right_rows])
                & (
                    (left_block < right_rows)
                    | ~(on_right[left_block] & on_left[right_rows])
                )
                & (100 * sizes[left_block] >= percent * sizes[right_rows])
                & (100 * sizes[right_rows] >= percent * sizes[left_block])
            )
            if len(left_pos):
                left = left_block[left_pos, 0]
                right = right_rows[right_pos]
                is_close = are_within_distance(
                    signatures[left], signatures[right], probes[left]
                )
                yield left[is_close], right[is_close]


def _find_spanning_edges(batch: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Verify candidates by exact Jaccard similarity, skipping pairs that are already connected."""
    shingle_sets = ShingleSets(batch["text"])
    labels = np.array(batch["component"])
    sources, targets = [], []
    for left, right in _iter_candidate_pairs(batch, percent):
        for start, stop in pairwise(run_offsets(left).tolist()):
            row, candidates = left[start], right[start:stop]
            candidates = candidates[labels[candidates] != labels[row]]
            n_shared = shingle_sets.count_shared(row, candidates)
            n_union = (
                shingle_sets.sizes[row] + shingle_sets.sizes[candidates] - n_shared
            )
            matches = candidates[(100 * n_shared >= percent * n_union) & (n_shared > 0)]
            min_label, *labels_to_merge = sorted({labels[row], *labels[matches]})
            for label in labels_to_merge:
                labels[labels == label] = min_label
                sources.append(min_label)
                targets.append(label)
    return pa.record_batch(
        list(np.array([sources, targets], np.int64)), ["source", "target"]
    )
