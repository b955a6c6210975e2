import itertools
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import near_dedup, queries
from tallyline.llm.hamming import (
    MAX_DISTANCE,
    PROBE_SHIFT,
    are_within_distance,
    explode_probe_keys,
)
from tallyline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyline.llm.shingles import sketch_texts
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
)


def brute_force_near_dedup(rows, threshold_pct=75):
    """Compare all pairs and return each document's ID, shingle count, cluster ID and keep flag."""
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingle_sets += [
            (doc_id, {tuple(words[start : start + 5]) for start in starts})
        ] * (doc_id is not None)
    cluster_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                node: low if label == high else label
                for node, label in cluster_ids.items()
            }
    return [
        (i, len(shingles), cluster_ids[i], cluster_ids[i] == i)
        for i, shingles in shingle_sets
    ]


def near_duplicate_rows():
    """Generate edited copies, a chain of overlapping texts, and texts dominated by one passage."""
    rng = random.Random(0)
    base_words = random_text(1, 100).split()
    chain_words = random_text(2, 400).split()
    texts = []
    for _ in range(120):
        edit_positions = set(rng.sample(range(100), rng.randint(0, 5)))
        words = (
            random_text(rng.random(), 1) if i in edit_positions else base_words[i]
            for i in range(100)
        )
        texts.append(" ".join(words))
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text(3, 40)} {random_text(100 + n, n % 20)}" for n in range(100)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_clusters_match_brute_force(spark, corpus):
    folder, rows = corpus
    assert to_multiset(queries.near_copies(spark, folder)) == to_multiset(
        brute_force_near_dedup(rows)
    )


def test_tiling_buckets_preserves_clusters(large):
    rows = near_duplicate_rows()
    assert to_multiset(
        find_near_duplicates(make_documents_df(large, rows), tile_shingles=2000)
    ) == to_multiset(brute_force_near_dedup(rows))


def test_shared_boilerplate_does_not_inflate_tiles(spark, monkeypatch):
    rows = [(n, f"{random_text(0, 70)} {random_text(n, 30)}") for n in range(1, 400)]
    confirmed_links_spy = mock.Mock(wraps=near_dedup.confirmed_links)
    monkeypatch.setattr(near_dedup, "confirmed_links", confirmed_links_spy)
    assert (
        find_near_duplicates(make_documents_df(spark, rows), tile_shingles=500)
        .filter("kept")
        .count()
        == 399
    )
    tiles_df = confirmed_links_spy.call_args.args[0]
    assert max(
        to_multiset(tiles_df.select("tile")).values()
    ) <= 4 and tiles_df.count() < len(rows)


def test_drop_near_duplicates_keeps_full_rows_and_respects_stricter_threshold(spark):
    rows = [
        *edge_case_rows(),
        *((doc_id + 100, text) for doc_id, text in near_duplicate_rows()),
    ]
    docs_df = make_documents_df(spark, rows)
    retained_ids = {row[0] for row in brute_force_near_dedup(rows, 90) if row[3]}
    assert to_multiset(drop_near_duplicates(docs_df, 90)) == to_multiset(
        r for r in docs_df.collect() if r.doc_id in retained_ids
    )
    with pytest.raises(ValueError):
        drop_near_duplicates(docs_df, 50)


def test_signatures_within_max_distance_are_compared_in_exactly_one_bucket(spark):
    rng = np.random.default_rng(0)
    left = rng.integers(0, 1 << 60, (50, 24))
    right = left.copy()
    for row in right:
        # Worst case: two mismatches in every chunk but one.
        for chunk, n_mismatches in enumerate(
            rng.permutation([1] + [2] * (MAX_DISTANCE // 2))
        ):
            for position in rng.choice(5, n_mismatches, replace=False):
                row[chunk] ^= rng.integers(1, 4096) << 12 * position
    signatures = pa.table({"pair": [*range(50)] * 2, "signature": [*left, *right]})
    key_counts_df = (
        explode_probe_keys(spark.createDataFrame(signatures))
        .groupBy("pair", "key")
        .count()
    )
    collisions = key_counts_df.filter("count = 2").orderBy("pair").collect()
    assert [row.pair for row in collisions] == list(range(50))
    probes = np.array([row.key >> PROBE_SHIFT for row in collisions])
    assert (
        are_within_distance(left, right, probes).all()
        and not are_within_distance(left, right, probes + 1).any()
    )


def test_signature_distances_are_consistent_with_independent_hashes():
    texts = [random_text(seed, 84).split() for seed in range(2000)]
    left, right = (
        sketch_texts(pa.array([" ".join(words[window]) for words in texts])).field(
            "signature"
        )
        for window in (slice(0, 74), slice(10, 84))
    )
    diff_bits = np.array(left.tolist()) ^ np.array(right.tolist())
    distances = sum(
        (diff_bits >> 12 * position & 4095 != 0).sum(axis=1) for position in range(5)
    )
    assert distances.mean() == pytest.approx(120 * 0.25, abs=0.5)
    assert distances.std() == pytest.approx((120 * 0.25 * 0.75) ** 0.5, abs=0.3)
