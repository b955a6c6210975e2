"""Partition a corpus into bounded-size shards so that identical text windows are co-located.

A *window* is a fixed-length byte range within one document. Its *anchor* is its minimizer: the
minimum hash of its half-length substrings. Identical windows have the same anchor, and about a
dozen adjacent windows share one. Documents are hash-partitioned into blocks and processed in three
steps.

1. Each block emits its distinct anchors, each with a count and a position.
2. Counts are summed within each anchor bucket. Windows whose anchor occurs only once are pruned.
   Every other anchor gets a *route*, a partition key derived from its first position in the corpus.
   The anchors of a duplicated passage therefore share a route, and the passage is shuffled as one
   piece. Passages with more duplicates are split into shorter pieces.
3. Each block extracts its passages and labels them with their routes.

A *crowded* anchor is a hot key, too frequent for any single shard. Its passages are compared only
within their own block. The first occurrences of its windows in each block are also shuffled
individually, keyed by the window's hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh32_intdigest

from tallyline.llm.batches import flatten, mix64, concat_ranges, run_offsets, unflatten

ANCHOR_SCHEMA = "bucket long, origin long, codes binary, cells binary, counts binary"
ROUTE_SCHEMA = "origin long, bucket long, codes binary, routes binary"
PASSAGE_SCHEMA = "route long, origin long, start long, doc_id long, passage binary"

_NOWHERE, _CROWDED = 0, 1
# Positions within a block are measured in 64-byte cells. A route covers up to 4096 cells of text.
_CELL_BITS = 6
_ROUTE_CELL_BITS = 12
_MAX_PASSAGE_LENGTH = 4096
_HASH_BATCH_SIZE = 1 << 15


class Block:
    """A block's documents, sorted and concatenated so the layout is independent of the shuffle."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.doc_ids = docs["doc_id"].to_numpy()
        self.data, self.offsets = flatten(docs["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1


@dataclass(frozen=True)
class Router:
    """The three routing steps for `window`-byte windows. Counts above `crowded` mark hot keys."""

    window: int
    n_buckets: int
    crowded: int

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        """Return the distinct anchors of a block's documents, one row per bucket."""
        block = Block(docs)
        keys, starts, lengths = self._anchors(block)
        order = keys.argsort()
        group_starts = run_offsets(keys[order])[:-1]
        # A long span with a single anchor, as in periodic text, counts as several short spans.
        counts = np.add.reduceat((lengths // self.window + 1)[order], group_starts)
        cells = np.minimum.reduceat(starts[order], group_starts) >> _CELL_BITS
        keys = keys[order[group_starts]]
        bucket_offsets = run_offsets(keys >> 32)
        return pa.table(
            {
                "bucket": keys[bucket_offsets[:-1]] >> 32,
                "origin": np.full(len(bucket_offsets) - 1, block.number),
                "codes": unflatten(keys.astype(np.uint32), bucket_offsets),
                "cells": unflatten(cells.astype(np.uint16), bucket_offsets),
                "counts": unflatten(counts.astype(np.uint32), bucket_offsets),
            }
        )

    def choose_routes(self, anchors: pa.Table) -> pa.Table:
        """Assign routes to a bucket's repeated anchors, returning one row per source block."""
        codes, offsets = _unpack_binary_column(anchors["codes"], np.uint32)
        origins = np.repeat(anchors["origin"].to_numpy(), np.diff(offsets))
        order = (
            np.sort(codes.astype(np.int64) << 31 | np.arange(len(codes))) & 0x7FFFFFFF
        )
        group_offsets = run_offsets(codes[order])
        counts = _unpack_binary_column(anchors["counts"], np.uint32)[0][order]
        counts = np.add.reduceat(counts, group_offsets[:-1], dtype=np.int64)
        first_cells = (
            origins << 16 | _unpack_binary_column(anchors["cells"], np.uint16)[0]
        )[order]
        first_cells = np.minimum.reduceat(first_cells, group_offsets[:-1])

        # Round counts up to powers of 8 so that a few edited copies do not split a passage.
        count_bits = 3 * np.ceil(np.log2(counts) / 3).astype(np.int64)
        regions = first_cells >> np.maximum(_ROUTE_CELL_BITS - count_bits, 0)
        anchor_routes = _hash_to_route(
            mix64((regions << 6 | count_bits).astype(np.uint64))
        )
        anchor_routes[counts > self.crowded] = _CROWDED
        anchor_routes[counts == 1] = _NOWHERE
        routes = np.empty(len(codes), np.uint32)
        routes[order] = np.repeat(anchor_routes, np.diff(group_offsets))

        routed_idx = np.flatnonzero(routes != _NOWHERE)
        origin_offsets = run_offsets(origins[routed_idx])
        return pa.table(
            {
                "origin": origins[routed_idx[origin_offsets[:-1]]],
                "bucket": np.full(
                    len(origin_offsets) - 1, anchors["bucket"][0].as_py()
                ),
                "codes": unflatten(codes[routed_idx], origin_offsets),
                "routes": unflatten(routes[routed_idx], origin_offsets),
            }
        )

    def cut_passages(self, docs: pa.Table, route_table: pa.Table) -> pa.Table:
        """Split a block's documents by anchor route, returning one row per passage."""
        block = Block(docs)
        keys, starts, lengths = self._anchors(block)
        routes, starts, lengths = _merge_adjacent_spans(
            _look_up_routes(keys, route_table), starts, lengths
        )

        is_hot = routes == _CROWDED
        routes[is_hot] = _hash_to_route(
            mix64(np.array([~block.number]).astype(np.uint64))
        )
        window_starts, window_routes = self._first_windows(
            block, concat_ranges(starts[is_hot], lengths[is_hot])
        )
        routes = np.append(routes, window_routes)
        starts = np.append(starts, window_starts)
        sizes = np.append(lengths, np.ones_like(window_starts)) + self.window - 1
        return pa.table(
            {
                "route": routes.astype(np.int64),
                "origin": np.full(len(starts), block.number),
                "start": starts,
                "doc_id": block.doc_ids[block.row_at(starts)],
                "passage": _extract_excerpts(block.data, starts, sizes),
            }
        )

    def _anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, start and window count of each run of windows sharing an anchor.

        A key holds the anchor's bucket in its high bits and 32 more hash bits in its low bits.
        """
        minima = np.zeros(len(block.data), np.uint64)
        for start in range(0, len(block.data) - self.window + 1, _HASH_BATCH_SIZE):
            batch_minima = _window_minima(
                block.data[start : start + _HASH_BATCH_SIZE + self.window - 1],
                self.window,
            )
            minima[start : start + len(batch_minima)] = batch_minima | 1
        tail_lengths = np.minimum(np.diff(block.offsets), self.window - 1)
        minima[concat_ranges(block.offsets[1:] - tail_lengths, tail_lengths)] = 0

        runs = run_offsets(minima)
        is_valid = minima[runs[:-1]] != 0
        starts = runs[:-1][is_valid]
        lengths = np.diff(runs)[is_valid]
        hashes = mix64(minima[starts])
        keys = (hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF
        return keys.astype(np.int64), starts, lengths

    def _first_windows(
        self, block: Block, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and routes of the given windows not seen in the block's earlier documents."""
        if not len(starts):
            return starts, np.empty(0, np.uint32)
        window_bytes = sliding_window_view(block.data, self.window)[starts].ravel()
        windows = unflatten(
            window_bytes, np.arange(len(starts) + 1) * self.window
        ).dictionary_encode()
        window_ids = windows.indices.to_numpy()
        doc_ids = block.doc_ids[block.row_at(starts)]
        min_doc_ids = np.full(len(windows.dictionary), doc_ids.max())
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        hashes = np.fromiter(
            map(xxh32_intdigest, windows.dictionary.to_pylist()), np.uint32
        )
        is_first = doc_ids == min_doc_ids[window_ids]
        return starts[is_first], _hash_to_route(hashes)[window_ids[is_first]]


def _window_minima(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum hash of each window's half-length substrings, hashed as 8-byte words."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = words = mix64(words.copy())
    for shift in range(8, window_size // 2 - 7, 8):
        hashes = hashes[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[shift:]
    covered = 1
    n_windows = len(data) - window_size + 1
    while step := min(covered, len(hashes) - n_windows):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _look_up_routes(keys: np.ndarray, route_table: pa.Table) -> np.ndarray:
    if not len(route_table):
        return np.full(len(keys), _NOWHERE, np.uint32)
    route_table = route_table.sort_by("bucket")
    codes, offsets = _unpack_binary_column(route_table["codes"], np.uint32)
    routed_keys = (
        np.repeat(route_table["bucket"].to_numpy(), np.diff(offsets)) << 32 | codes
    )
    positions = np.minimum(routed_keys.searchsorted(keys), len(routed_keys) - 1)
    routes, _ = _unpack_binary_column(route_table["routes"], np.uint32)
    return np.where(routed_keys[positions] == keys, routes[positions], _NOWHERE)


def _merge_adjacent_spans(
    routes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent same-route spans into bounded-length passages and drop unrouted spans."""
    is_first = np.ones(len(routes), bool)
    is_first[1:] = (routes[1:] != routes[:-1]) | (starts[1:] != (starts + lengths)[:-1])
    first_idx = np.flatnonzero(is_first)
    routes, starts, lengths = (
        routes[first_idx],
        starts[first_idx],
        np.add.reduceat(lengths, first_idx),
    )

    n_parts = np.where(routes == _NOWHERE, 0, -(-lengths // _MAX_PASSAGE_LENGTH))
    part_offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * _MAX_PASSAGE_LENGTH
    routes, starts, lengths = (
        np.repeat(values, n_parts) for values in (routes, starts, lengths)
    )
    return (
        routes,
        starts + part_offsets,
        np.minimum(lengths - part_offsets, _MAX_PASSAGE_LENGTH),
    )


def _extract_excerpts(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    text = data.tobytes()
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array(
        (text[start:end] for start, end in bounds), pa.binary(), size=len(starts)
    )


def _hash_to_route(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes.astype(np.uint32), _CROWDED + 1)


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
