import zlib

import numpy as np
import pytest

from tallyline.llm import queries
from tallyline.llm.corpus import read_documents
from tallyline.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import to_multiset, make_documents_df, random_text

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "aeiouü"}
LABELS = [name for name in ALPHABETS for _ in range(6)]
TEXTS = [random_text(seed, 30, ALPHABETS[name]) for seed, name in enumerate(LABELS)]


@pytest.fixture(scope="module")
def model(large):
    rows = list(enumerate([*TEXTS, "12", None, "abc"]))
    docs = make_documents_df(large, rows, lang=[*LABELS, "x", "y", None])
    return fit_language_model(docs, ridge=0.05)


def cosine_kernel(text_a, text_b):
    a, b = (
        {
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }
        for text in (text_a.lower(), text_b.lower())
    )
    return len(a & b) / (len(a) * len(b)) ** 0.5


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark, model):
    unseen = [
        "Fade",
        "HIGH hedge",
        random_text(90, 9000, "abcdef") + " " + random_text(91, 9000, "aeiouü"),
    ]
    gram_matrix = np.array([[cosine_kernel(a, b) for b in TEXTS] for a in TEXTS])
    targets = np.array(
        [[label == name for name in ALPHABETS] for label in LABELS], float
    )
    coefficients = np.linalg.solve(gram_matrix + 0.05 * np.eye(len(TEXTS)), targets)
    exp_logits = np.exp(
        10
        * np.array([[cosine_kernel(a, b) for b in TEXTS] for a in unseen])
        @ coefficients
    )

    predictions = identify_languages(
        make_documents_df(spark, list(enumerate(unseen)), 1), model
    ).collect()
    assert [row.language for row in predictions] == [
        list(ALPHABETS)[i] for i in exp_logits.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        exp_logits.max(1) / exp_logits.sum(1), abs=1e-4
    )


def test_drops_texts_without_letters_or_in_unknown_script(spark, model):
    identifiable_text = random_text(50, 40, "defghi")
    docs = make_documents_df(
        spark,
        [
            (1, identifiable_text),
            (1, identifiable_text),
            (2, None),
            (3, "42 !"),
            (4, "日本語の文章"),
        ],
    )
    assert to_multiset(drop_unidentified(docs, model)) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_learns_rare_language_from_bounded_sample(spark):
    labels = ["aa"] * 300 + ["bb"] * 4
    rows = [(n, random_text(n, 30, ALPHABETS[name])) for n, name in enumerate(labels)]
    docs = make_documents_df(spark, rows, lang=labels)
    model = fit_language_model(docs, examples_per_language=10, n_landmarks=4)
    assert to_multiset(identify_languages(docs, model).drop("score")) == to_multiset(
        enumerate(labels)
    )


def test_model_size_is_bounded_for_long_texts_in_large_scripts(spark):
    script_starts = {"han": 0x4E00, "hangul": 0xAC00}
    alphabets = {
        name: "".join(map(chr, range(start, start + 2000)))
        for name, start in script_starts.items()
    }
    labels = list(script_starts) * 6
    rows = [(n, random_text(n, 3000, alphabets[name])) for n, name in enumerate(labels)]
    docs = make_documents_df(spark, rows, lang=labels)
    model = fit_language_model(
        docs.filter("doc_id < 10"), n_landmarks=9, landmark_grams=500
    )
    assert 500 < len(model.grams) == len(model.weights) <= 9 * 500
    assert to_multiset(identify_languages(docs, model).drop("score")) == to_multiset(
        enumerate(labels)
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    predictions_df = queries.predicted_languages(spark, folder).join(
        read_documents(spark, folder), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.filter("held_out").collect()
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98


def test_every_row_gets_a_prediction(spark, corpus):
    folder, rows = corpus
    predictions = queries.predicted_languages(spark, folder).collect()
    expected_split = [
        (i, None if i is None else zlib.crc32(str(i).encode()) % 5 == 0)
        for i, _ in rows
    ]
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected_split)
    assert all(
        (row.lang_pred == "und") == (row.score == 0) and row.score <= 1
        for row in predictions
    )
