import random
from collections import Counter

from pyspark.sql.functions import avg, expr

from tallyline.llm import queries
from tallyline.llm.quality import QualityRule, evaluate_quality
from tests.llm.support import (
    WORD_PATTERN,
    to_multiset,
    make_documents_df,
    physical_plan,
    random_text,
)


def expected_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark, corpus):
    folder, rows = corpus
    actual = queries.quality_verdicts(spark, folder).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (i, *expected_quality_metrics(text or "")) for i, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_repeated_trigrams_with_small_vocabulary(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "ab", "ba"], k=n % 25))) for n in range(200)
    ]
    result_df = evaluate_quality(make_documents_df(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, expected_quality_metrics(text)[4]) for n, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [f"the {random_text(seed, 7)}" for seed in range(12)]
    text_by_rule = {
        "": "\n".join(lines),
        "too_short": lines[0],
        "repeated_phrases": " ".join(lines[:4] * 3),
        "word_length": " ".join(lines) + " " + "z" * 900,
        "symbols": "#\n".join(lines),
        "few_letters": " 123456789012345678\n".join(lines),
        "few_stop_words": random_text(0, 90, "kqxz"),
        "repeated_lines": "\nshare\nprint\n".join(lines),
        "bullet_lines": "- " + "\n- ".join(lines),
        "cut_off_lines": "…\n".join(lines),
        "short_lines": "\n".join(lines).replace(" ", "\n"),
    }
    result_df = evaluate_quality(
        make_documents_df(spark, list(enumerate(text_by_rule.values())))
    ).orderBy("doc_id")
    assert [",".join(row.broken_rules) for row in result_df.collect()] == list(
        text_by_rule
    )


def test_custom_rules_replace_defaults(spark):
    docs_df = make_documents_df(spark, [(1, "a b c"), (2, "a b c d"), (3, None)])
    rules = [
        QualityRule("long", "n_words", most=3),
        QualityRule("dull", "n_symbols", per="n_lines", most=0),
    ]
    assert to_multiset(
        evaluate_quality(docs_df, rules).filter("kept").select("doc_id")
    ) == to_multiset([(1,), (3,)])
    assert evaluate_quality(docs_df, rules=[]).filter("kept").count() == 3


def test_quality_filter_matches_labels_without_python_udfs_or_shuffles(spark, data_dir):
    result_df = queries.quality_verdicts(spark, f"{data_dir}/sf0.01")
    assert not any(node in physical_plan(result_df) for node in ("Python", "Exchange"))
    labeled_df = result_df.join(
        spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id"
    )
    accuracy = avg(expr("int(kept = (quality = 1))"))
    assert labeled_df.filter("n_words >= 50").agg(accuracy).first()[0] > 0.98
