import re

import pytest

from tallyline.llm import queries
from tallyline.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyline.llm.licenses import required_band_count, find_licenses
from tests.llm.support import to_multiset, make_documents_df, physical_plan, random_text


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def best_license_containment(rows):
    """Return the maximum full-text containment per (document, license), where at least 0.8."""
    max_scores = {}
    for doc_id, doc_shingles in (
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ):
        for name, license_text in TEMPLATES:
            containment = len(doc_shingles & shingles(license_text)) / len(
                shingles(license_text)
            )
            max_scores[doc_id, name] = max(
                containment, max_scores.get((doc_id, name), 0)
            )
    return [
        (*key, containment)
        for key, containment in max_scores.items()
        if containment >= 0.8
    ]


def test_licenses_match_brute_force(spark, corpus):
    folder, rows = corpus
    result_df = queries.declared_licenses(spark, folder)
    assert to_multiset(
        result_df.select("doc_id", "license", "containment")
    ) == to_multiset(best_license_containment(rows))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_every_template_is_found_at_every_alignment(large):
    texts = [
        f"{random_text(n, n)}\n// {license_text.upper().replace(' ', '  ')} {random_text(-n, n % 3)}"
        for _, license_text in TEMPLATES
        for n in range(9)
    ]
    texts.append(
        f"{random_text(0, 30_000)} {TEMPLATES[0].text} {random_text(1, 99)} {TEMPLATES[-1].text}"
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    result_df = find_licenses(make_documents_df(large, rows)).select(
        "doc_id", "license", "containment"
    )
    assert to_multiset(result_df) == to_multiset(best_license_containment(rows))


def test_edited_notices_match_but_scattered_phrases_do_not(spark):
    words = random_text(9, 42).split()
    edited = " ".join([*words[:20], "two more", *words[20:]])
    scattered = f" {random_text(1, 100)} ".join(
        " ".join(words[start : start + 12]) for start in range(0, 40, 10)
    )
    docs_df = make_documents_df(
        spark, [(1, f"{random_text(2, 50)} {edited}"), (2, scattered)]
    )
    matches = find_licenses(
        docs_df, [LicenseTemplate("own", " ".join(words))], hashes_per_band=2
    ).collect()
    assert [row[:3] for row in matches] == [(1, "own", 38 / 40)] and edited in matches[
        0
    ].excerpt


def test_band_count_is_minimal_for_false_negative_rate():
    assert (
        (5 / 6) ** required_band_count(1e-5, 1)
        <= 1e-5
        < (5 / 6) ** (required_band_count(1e-5, 1) - 1)
    )


def test_rejects_settings_without_recall_guarantee(spark):
    with pytest.raises(ValueError, match="fewer than"):
        find_licenses(
            make_documents_df(spark, []), [LicenseTemplate("short", "Public domain")]
        )
    with pytest.raises(ValueError, match="guaranteed"):
        find_licenses(make_documents_df(spark, []), min_containment=0.5)
