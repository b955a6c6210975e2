"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Each rule bounds a text count or the ratio of two counts. Evaluation needs no shuffle or Python UDF
and takes O(n log n) for a text of n words. The default thresholds follow Rae et al. (2021), relaxed
where ordinary prose would fail them.

Rows are evaluated independently, whether `doc_id` is null, duplicated or unique. Null or empty text
has no words and fails `too_short`. A ratio with a zero denominator never violates a rule.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyline.llm.corpus import WHITE_SPACE, eval_once, index_range, sanitized_text

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los del se las por con no una su para es al
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a `text_counts` field or on the ratio of two fields."""

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def is_broken(self) -> Column:
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        return coalesce(~value.between(self.least, self.most), lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_letters", "n_non_letters", per="word_chars", most=0.25),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
    QualityRule("short_lines", "n_words", per="n_lines", least=3),
)


def evaluate_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `text_counts` fields, `broken_rules` names and `kept` flag."""
    rule_names = array(*(when(rule.is_broken(), rule.name) for rule in rules))
    violations = array_compact(rule_names.cast("array<string>"))
    counts_df = docs_df.select(
        "doc_id", inline(array(text_counts(sanitized_text(), stop_words)))
    )
    return counts_df.withColumns(
        {"broken_rules": violations, "kept": size(violations) == 0}
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts available to quality rules. Blank lines are ignored."""

    def split_text(text: Column) -> Column:
        words = array_remove(split(text, f"[{WHITE_SPACE}]"), "")
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        )
        return struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    def compute_counts(parts: Column) -> Column:
        text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_non_letters": regexp_count(
                text, lit(rf"[^\p{{L}}{WHITE_SPACE}\p{{M}}]")
            ),
            "n_stop_words": _count_matching(words, lambda word: word.isin(*stop_words)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return eval_once(eval_once(text, split_text), compute_counts)


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so trigrams are sorted by hash first and
    only those that share a hash are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    packed_hashes = transform(
        index_range(size(words) - 2),
        lambda start: shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start,
    )
    candidate_starts = transform(
        _values_with_duplicate_keys(
            packed_hashes, lambda packed: shiftright(packed, 32)
        ),
        lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidates = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("at")
        ),
    )
    dup_starts = _values_with_duplicate_keys(
        candidates, lambda trigram: trigram["words"]
    )["at"]
    covered = flatten(
        transform(dup_starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(covered))


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key is not unique. Sorting by value must make equal keys adjacent."""
    return eval_once(
        sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        ),
    )
