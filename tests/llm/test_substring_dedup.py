import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import queries
from tallyline.llm.batches import rebatch_by_key
from tallyline.llm.passage_routing import Router
from tallyline.llm.substring_dedup import assign_blocks, remove_repeated_text
from tallyline.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import to_multiset, make_documents_df, physical_plan, random_text


def brute_force_substring_dedup(rows, window=50):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = sorted((i, (text or "").encode()) for i, text in rows if i is not None)
    first_seen = {}
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_seen.setdefault(data[start : start + window], doc_id) < doc_id:
                removal_mask[start : start + window] = b"\x01" * window
        spans = tuple(run.span() for run in re.finditer(b"\x01+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"abaab", b"ab" * 40]),
        max_size=60,
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    data = b"".join(parts)
    suffix_order = suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_order)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    permuted_lcp = permuted_lcp_array(np.frombuffer(data, np.uint8), suffix_order)
    assert permuted_lcp[suffix_order].tolist() == expected


def test_suffix_array_of_long_text():
    data = (random_text(0, 30_000, "abc") + random_text(1, 500) * 2).encode()
    suffix_order = suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert sorted(suffix_order) == list(range(len(data)))
    assert all(
        data[a : a + 4000] < data[b : b + 4000]
        for a, b in zip(suffix_order, suffix_order[1:])
    )


def test_removed_text_matches_brute_force(spark, corpus):
    folder, rows = corpus
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_substring_dedup(rows)
    ]
    assert to_multiset(queries.repeated_text(spark, folder)) == to_multiset(expected)


@pytest.mark.parametrize(
    "window, block_bytes, shard_bytes",
    [(50, 4000, 1000), (50, 30_000, 1 << 20), (9, 9000, 400)],
)
def test_result_is_independent_of_block_and_shard_size(
    large, window, block_bytes, shard_bytes
):
    rng = random.Random(window)
    source = random_text(7, 1500)

    def generate_fragment():
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(40, 120)]
        unique_text = random_text(rng.random(), 5)
        return rng.choice(
            [excerpt, unique_text, source[:90], "=" * rng.randint(45, 55), "ab" * 60]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(300)
    ] + [source] * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_text(
        make_documents_df(large, rows), window, block_bytes, shard_bytes
    )
    actual = [
        (i, n, tuple(map(tuple, spans)), remaining)
        for i, n, spans, remaining in result_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(brute_force_substring_dedup(rows, window))


def test_texts_with_same_id_span_blocks_and_do_not_deduplicate_each_other(large):
    rows = [
        (n if n % 3 else 100, f"{random_text(n, 9)} {random_text(-n % 150, 15)}")
        for n in range(300)
    ]
    docs_df = make_documents_df(large, rows)
    assert max(to_multiset(assign_blocks(docs_df, 30).select("block")).values()) < 30
    result_df = remove_repeated_text(docs_df, block_bytes=2000)
    actual = [
        (i, n, tuple(map(tuple, spans)), remaining)
        for i, n, spans, remaining in result_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(brute_force_substring_dedup(rows))


def test_texts_are_shuffled_once(spark, data_dir):
    result_df = queries.repeated_text(spark, f"{data_dir}/sf0.001")
    result_df.collect()
    assert (
        physical_plan(result_df).partition("Initial Plan")[0].count("ReusedExchange")
        == 2
    )


def test_shared_boilerplate_does_not_skew_routes():
    router = Router(window=50, n_buckets=1, crowded=50)
    boilerplate = random_text(0, 20)
    blocks = [
        pa.Table.from_pylist(
            [
                {"block": b, "doc_id": i, "text": f"{i} {boilerplate}".encode()}
                for i in range(b, 900, 30)
            ]
        )
        for b in range(30)
    ]
    routes = router.choose_routes(pa.concat_tables(map(router.list_anchors, blocks)))
    passages = [
        router.cut_passages(block, routes[b : b + 1]) for b, block in enumerate(blocks)
    ]
    route_sizes = (
        pa.concat_tables(passages).group_by("route").aggregate([([], "count_all")])
    )
    assert max(route_sizes["count_all"].to_pylist()) < 200


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    keys = [1, 2], [2], [], [2], [3], [3, 4]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert actual == [[1], [2, 2, 2], [3, 3], [4]]
