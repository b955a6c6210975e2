from collections import defaultdict

import numpy as np

import corpus_pipeline
from tests.llm.support import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    text_a = random_text(1, 900, "abcdef")
    text_b = random_text(2, 60, "uvwxyz")
    rows = [
        (1, text_a, "aa"),
        (2, text_a.replace(" ", "\n"), "aa"),
        (3, f"{text_a} face", None),
        # Dummy password for this test.
        (4, f"{text_b} password=madeup1234", "bb"),
        (5, "12 34", "bb"),
        (6, None, "aa"),
    ]
    docs = make_documents_df(spark, rows, lang=[row[2] for row in rows])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert texts == {1: text_a, 4: f"{text_b} password=[SECRET]"}


def test_stages_handle_edge_cases_and_preserve_schema(spark):
    docs = make_documents_df(
        spark, edge_case_rows(), lang=["aa", None] * (len(edge_case_rows()) // 2)
    )
    results = [stage(spark, docs, "unused") for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [result.count() for result in results[:-1]] == [13, 12, 13, 18]
    assert results[-1].filter("piece = 0").count() == 18


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_masking_secrets_updates_character_count(spark):
    # Dummy token for this test.
    rows = [(1, "token=madeup123456"), (2, "plain"), (3, None)]
    masked_df = corpus_pipeline.hide_secrets(
        spark, make_documents_df(spark, rows, n_chars=[18, None, 0]), ""
    )
    assert to_multiset(masked_df.select("n_chars")) == to_multiset(
        [(len("token=[SECRET]"),), (None,), (0,)]
    )
