import random

import numpy as np
import pytest

from tallyline.llm import token_files
from tallyline.llm.corpus import read_documents
from tallyline.llm.token_files import count_tokens, list_token_files, write_token_files
from tests.llm.support import to_multiset, make_documents_df

SEPARATOR_TOKEN_ID = 0x0101


def split(token_ids):
    ends = [i for i, token in enumerate(token_ids) if token == SEPARATOR_TOKEN_ID]
    ends += (
        [len(token_ids)] if token_ids and token_ids[-1] != SEPARATOR_TOKEN_ID else []
    )
    starts = [0, *(end + 1 for end in ends)]
    return [
        (n, start, end - start, end < len(token_ids))
        for n, (start, end) in enumerate(zip(starts, ends))
    ]


@pytest.mark.parametrize("id_bytes, block_tokens", [(2, 1), (2, 7), (4, 1000)])
def test_documents_are_merged_across_block_boundaries(
    large, tmp_path, monkeypatch, id_bytes, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_SECTION", 3)
    tokens_by_file = {
        # Adjacent 0x0100 and 0x0001 tokens contain the separator's bytes at an unaligned offset.
        "mixed 100%.bin": random.Random(0).choices(
            [SEPARATOR_TOKEN_ID, 0x0100, 0x0001, 7, 9], k=200
        ),
        "long.bin": [1, SEPARATOR_TOKEN_ID, *[5] * 150, SEPARATOR_TOKEN_ID, 2, 3],
        "open.bin": [4] * 30,
        "blank.bin": [SEPARATOR_TOKEN_ID] * 9,
        "empty.bin": [],
    }
    for name, token_ids in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, f"<u{id_bytes}").tobytes() + b"\x01"
        )
    files_df = list_token_files(large, str(tmp_path))
    files_df = files_df.union(files_df).union(
        large.sql("VALUES (NULL, 8L), ('gone', NULL)")
    )
    counts_df = count_tokens(
        files_df.selectExpr("*", "0 AS first"),
        SEPARATOR_TOKEN_ID,
        id_bytes,
        block_tokens,
    )
    actual = [(row.file.rpartition("/")[2], *row[1:]) for row in counts_df.collect()]
    assert to_multiset(actual) == to_multiset(
        (name, *row)
        for name, token_ids in tokens_by_file.items()
        for row in split(token_ids)
    )


def test_written_token_counts_match_reference_tokenizer(
    spark, corpus, vocabulary, tokenizer, tmp_path
):
    folder, rows = corpus
    doc_index_df = write_token_files(
        read_documents(spark, folder), vocabulary, str(tmp_path)
    )
    counts_df = count_tokens(list_token_files(spark, str(tmp_path)), separator=50256)
    result_df = counts_df.join(doc_index_df, ["file", "ordinal"], "full").select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(result_df) == to_multiset(
        (i, len(tokenizer.encode(text or "").ids)) for i, text in rows
    )


def test_separator_is_never_written_inside_a_document(spark, vocabulary, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, "a<|endoftext|>b")]), vocabulary, str(tmp_path)
    )
    token_ids = np.fromfile(next(tmp_path.glob("*.bin")), "<u2")
    assert np.flatnonzero(token_ids == 50256).tolist() == [len(token_ids) - 1]


def test_write_rejects_non_empty_folder_and_token_id_overflow(
    spark, vocabulary, tmp_path
):
    docs_df = make_documents_df(spark, [(1, "a")])
    with pytest.raises(ValueError, match="do not fit"):
        write_token_files(docs_df, vocabulary, str(tmp_path), id_bytes=1)
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, vocabulary, str(tmp_path))
