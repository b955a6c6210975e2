import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tallyline.llm import queries
from tallyline.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tallyline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.support import to_multiset


def min_bin_count(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count and, for that count, the minimum load of the last bin."""
        options = []
        for i, size in enumerate(remaining):
            n_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            options.append(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            )
        return min(options, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def get_packed_items(plan):
    item_counts = Counter()
    for bins in plan:
        for size, n_per_bin in bins.contents:
            item_counts[size] += n_per_bin * bins.count
    return item_counts


def assert_contiguous(pieces, capacity):
    """Assert that pieces are packed contiguously within capacity and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = random.Random(0)
    fixed_by_item_count = Counter()
    for _ in range(1500):
        capacity = rng.randint(6, 40)
        sizes = rng.choices(range(rng.randint(1, capacity // 3), capacity + 1), k=3)
        sizes += rng.choices(
            range(capacity // 5, capacity // 2 + 1), k=rng.randint(0, 6)
        )
        fixed_bins, remaining_counts = reduce_by_dominance(
            np.bincount(sizes, minlength=capacity + 1), capacity
        )
        remaining_sizes = np.repeat(np.arange(capacity + 1), remaining_counts).tolist()
        assert get_packed_items(fixed_bins) + Counter(remaining_sizes) == Counter(sizes)
        n_bins = sum(bins.count for bins in fixed_bins) + min_bin_count(
            remaining_sizes, capacity
        )
        assert n_bins == min_bin_count(sizes, capacity)
        fixed_by_item_count.update(
            sum(n_per_bin for _, n_per_bin in bins.contents) for bins in fixed_bins
        )
    assert min(fixed_by_item_count[n_items] for n_items in (1, 2, 3)) > 50


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        sizes, loads = (
            rng.choices(range(1, rng.randint(2, 31)), k=rng.randint(0, 150)),
            [],
        )
        for size in sorted(sizes, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + size <= 30), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + size)
        plan = best_fit_decreasing(np.bincount(sizes, minlength=31), 30)
        planned_loads = [
            sum(s * n for s, n in bins.contents)
            for bins in plan
            for _ in range(bins.count)
        ]
        assert sorted(planned_loads) == sorted(loads) and get_packed_items(
            plan
        ) == Counter(sizes)


def test_plan_stays_small_for_trillions_of_items():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 10**10, 2048))
    plan = plan_bins(histogram, 2048)
    assert len(plan) < 3 * 2048 and get_packed_items(plan) == +Counter(
        dict(enumerate(histogram.tolist()))
    )


def test_pieces_match_reference_tokenizer_and_pack_efficiently(
    spark, corpus, tokenizer
):
    folder, rows = corpus
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed_df = queries.packed_pieces(spark, folder)
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    assert (
        assert_contiguous(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048 + 1
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(large):
    length_expr = "if(id % 3 = 0, 7, id % 20 + 1) AS length"
    pieces_df = large.range(3000).selectExpr("id", length_expr, "0 AS row")
    first, second = (
        pack_pieces(pieces_df.repartition(n), capacity=20).collect() for n in (1, 5)
    )
    assert to_multiset(first) == to_multiset(second) and len(first) == 3000
    assert_contiguous(first, 20)


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    rows = [(1, np.array([1, 2, 3, 4, 5], "<u4").tobytes()), (2, None)]
    pieces_df = split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, ids binary"), 4, end_id=9
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, 4)).collect()
    actual = sorted(
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids) for row in sequences
    )
    assert actual == [([1, 2, 9], [1, 2]), ([3, 4, 5, 9], [1])]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.sql("VALUES (0), (5), (NULL), (4) AS pieces(length)"), capacity=4
        )
