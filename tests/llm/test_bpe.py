import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyline.llm import bpe, queries
from tallyline.llm.bpe_tables import NO_TOKEN, PairTable
from tallyline.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, read_vocabulary
from tests.llm.support import to_multiset, make_documents_df, random_text


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def assert_encodings_match(encoder, tokenizer, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).tolist()
    ]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, ids, reference in zip(texts, actual, expected)
        if ids != reference.ids
    ] == []


def test_token_ids_match_reference_and_round_trip(spark, corpus, tokenizer):
    def compute_expected(text):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    folder, rows = corpus
    actual = queries.token_round_trip(spark, folder)
    assert to_multiset(actual) == to_multiset(
        (i, *compute_expected(text or "")) for i, text in rows
    )


def test_encodes_whitespace_contractions_and_special_tokens(encoder, tokenizer):
    fragments = [
        *"''' stmdrvelS1²é日🙂.!<  \n\t\x00\x1c\x85 　",
        "ll",
        "re",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    assert_encodings_match(encoder, tokenizer, [*texts, "<|endo", "ftext|>"])


def test_pretokenization_matches_reference_across_unicode(encoder, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 97),
    ]
    assert_encodings_match(
        encoder, tokenizer, [f"{chr(cp)}'s  {chr(cp)}" for cp in code_points]
    )


def test_backtracks_on_long_runs_and_concatenated_tokens(
    encoder, tokenizer, vocabulary
):
    rng = random.Random(3)
    token_texts = [token.decode(errors="ignore") for token in vocabulary.tokens]
    concatenated = [
        "".join(rng.choices(token_texts, k=4)).replace(" ", "") for _ in range(5000)
    ]
    runs = [
        unit * n
        for unit in ("a", "-", "=", "0", "ab", "ÃÂ", "\n")
        for n in range(1, 200, 3)
    ]
    assert_encodings_match(encoder, tokenizer, [*token_texts, *concatenated, *runs])
    assert_encodings_match(
        encoder, tokenizer, [random_text(0, 9000).replace(" ", ""), "-" * 9001]
    )


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, vocabulary):
    rng = random.Random(4)
    sequences = [
        rng.choices([*range(256), 50256, 60_000], k=n % 9) for n in range(2000)
    ]
    packed = pa.table(
        {"ids": [*(np.array(ids, "<u4").tobytes() for ids in sequences), None]}
    )
    actual = (
        spark.createDataFrame(packed)
        .select(bpe.decode(col("ids"), vocabulary))
        .collect()
    )
    assert [row[0] for row in actual] == [*tokenizer.decode_batch(sequences, False), ""]


def test_special_tokens_can_be_encoded_as_plain_text(spark, vocabulary):
    encoded_df = bpe.encode(
        make_documents_df(spark, [(1, "<|endoftext|>")]),
        vocabulary,
        find_specials=False,
    )
    ids, text = encoded_df.select("ids", bpe.decode(col("ids"), vocabulary)).first()
    assert len(ids) > 4 and text == "<|endoftext|>"


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(
            os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )


def test_vectorized_pair_check_matches_scalar_check(vocabulary):
    table = PairTable(vocabulary)
    # Oversample early tokens: they are short, so many of their pairs are incompatible.
    tokens = [*table.origins, *list(table.origins)[:1000] * 50]
    left, right = np.random.default_rng(0).choice(tokens, (2, 50_000))
    left[:100], left[100:2000] = NO_TOKEN, right[100:2000]
    expected = list(map(table.allows, left.tolist(), right.tolist()))
    assert (
        table.allows_each(left, right).tolist() == expected
        and expected.count(False) > 1000
    )
