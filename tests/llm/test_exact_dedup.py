from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyline.llm import exact_dedup, queries
from tallyline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
    text_digest,
)
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    physical_plan,
)

SKEWED_ROWS = [
    (n, "hot  text" if n % 3 == 1 else "warm" if n % 7 == 0 else f"text {n // 2}")
    for n in reversed(range(900))
]


def test_exact_duplicates_match_reference_sql(spark, corpus):
    folder, _ = corpus
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
    expected = connection.sql(
        Path(exact_dedup.__file__).with_name("exact_copies.sql").read_text()
    )
    actual = queries.exact_copies(spark, folder)
    assert actual.columns == expected.columns
    assert to_multiset(actual) == to_multiset(expected.fetchall())


def test_finds_exactly_the_frequent_digests(large):
    digests_df = make_documents_df(large, SKEWED_ROWS).select("doc_id", text_digest())
    actual = find_frequent_digests(digests_df, n_counters=12).select(
        "keep_id", "group_size"
    )
    assert to_multiset(actual) == to_multiset([(1, 300), (0, 86)])


def test_result_is_independent_of_n_counters(large):
    docs = make_documents_df(
        large, [*SKEWED_ROWS, (1, "hot\ttext"), (None, "hot text")]
    )
    with_few, with_many = (
        to_multiset(find_exact_duplicates(docs, n).drop("digest")) for n in (2, 5000)
    )
    assert with_few == with_many
    assert (
        with_few[1, 1, 302, True]
        == with_few[1, 1, 302, False]
        == with_few[None, 1, 302, False]
        == 1
    )


@pytest.mark.parametrize("doc_id", [-1, None])
def test_keeps_one_row_of_skewed_duplicate_group(large, doc_id):
    docs = make_documents_df(
        large, [(doc_id, "same") if n % 3 == 0 else (n, f"{n}") for n in range(900)]
    )
    actual = to_multiset(
        find_exact_duplicates(docs, n_counters=4)
        .filter("group_size > 1")
        .drop("digest")
    )
    assert actual == {(doc_id, doc_id, 300, True): 1, (doc_id, doc_id, 300, False): 299}
    deduplicated_df = drop_exact_duplicates(docs, n_counters=4)
    assert len(
        deduplicated_df.collect()
    ) == 601 and "row_number(), 1, Partial" in physical_plan(deduplicated_df)


def test_deduplication_keeps_one_full_row_per_text(large):
    docs = make_documents_df(large, edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs, n_counters=6)
    assert deduplicated_df.dtypes == docs.dtypes
    assert not to_multiset(deduplicated_df) - to_multiset(docs)
    retained_ids = sorted(row.doc_id for row in deduplicated_df.collect())
    assert retained_ids == [-(2**63), 1, 3, 4, 5, 6, 8, 8, 9, 10, 11, 12]
