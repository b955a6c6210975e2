"""Detect license notices anywhere in a text using only built-in Spark functions.

Texts and templates are split into eight-word sliding windows with 50% overlap. MinHash LSH over
each window's three-word shingles retrieves candidate templates. A candidate is confirmed if the
text around the window contains enough of the template's shingles. Matching ignores case and
punctuation.

Any notice that meets the threshold shares two adjacent shingles with its template, or the
template's only shingle. At least one pair of their windows therefore has a Jaccard similarity of
1/6 or more. The number of bands is derived from this bound and the allowed miss probability.

Rows with a null `doc_id` are dropped, and rows that share a `doc_id` are reported together. Null
and empty texts have no matches. Ties between matches are broken by earliest position in the text.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyline.llm.corpus import eval_once, select_docs_with_id, index_range
from tallyline.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyline.operators.joins import Lookup, lookup_join

SHINGLE_WORDS = 3
WINDOW_WORDS = 8
WINDOW_STEP = 4
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-5

_WINDOW_SHINGLES = WINDOW_WORDS - SHINGLE_WORDS + 1


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    hashes_per_band: int = 1,
) -> DataFrame:
    """Return the best match for each `doc_id` and detected `license`.

    `containment` is the fraction of the template's shingles found in `excerpt`, the matched region
    starting at word index `first_word`. Increasing `hashes_per_band` reduces false-positive
    candidates but requires many more bands.
    """
    if not 2 / 3 < min_containment <= 1:
        raise ValueError(
            "retrieval is guaranteed for containments above 2/3 and up to 1"
        )
    lsh_params = required_band_count(miss_probability, hashes_per_band), hashes_per_band
    template_lookup = Lookup(_build_template_table(docs.sparkSession, templates))
    texts = select_docs_with_id(docs)

    # A region is the span the template would cover if the matching windows were aligned, padded
    # to allow for misalignment and inserted words.
    index = _explode_band_keys(
        template_lookup.rows.select("template", "n_words", "text"), *lsh_params
    ).selectExpr(
        "key",
        "template",
        f"start + {WINDOW_WORDS} + n_words DIV 4 AS lead",
        f"n_words + 2 * ({WINDOW_WORDS} + n_words DIV 4) AS length",
    )
    region = "struct(template, int(greatest(start - lead, 0)) AS first_word, int(length) AS length)"
    candidates = (
        lookup_join(_explode_band_keys(texts, *lsh_params), index, "key")
        .groupBy("doc_id")
        .agg(expr(f"collect_set({region}) AS regions"))
    )
    excerpts = lookup_join(texts, candidates, "doc_id").select(
        "doc_id", inline(eval_once(_split_words(col("text")), _extract_excerpts))
    )
    n_shared = size(
        array_intersect("shingles", eval_once(col("words"), _build_shingles))
    )
    matches = (
        template_lookup.attach(excerpts, "template")
        .withColumn("containment", n_shared / size("shingles"))
        .filter(col("containment") >= min_containment)
    )
    best_match = "min(struct(-containment, first_word, array_join(words, ' ') AS excerpt)) AS best"
    return (
        matches.groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), expr(best_match))
        .select("doc_id", "license", "containment", "best.first_word", "best.excerpt")
    )


def required_band_count(miss_probability: float, hashes_per_band: int) -> int:
    """Return the number of bands that keeps the worst-case miss rate within `miss_probability`."""
    collision_probability = (1 / _WINDOW_SHINGLES) ** hashes_per_band
    return math.ceil(math.log(miss_probability) / math.log1p(-collision_probability))


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = []
    for template_id, (name, text) in enumerate(templates):
        if len(re.findall(r"[^\W_]+", text)) < SHINGLE_WORDS:
            raise ValueError(
                f"a template of {name} has fewer than {SHINGLE_WORDS} words"
            )
        rows.append(struct(lit(template_id), lit(name), lit(text)))
    table = array(*rows).cast(
        "array<struct<template: int, license: string, text: string>>"
    )
    words = _split_words(col("text"))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(table))
        .withColumns(
            {"n_words": size(words), "shingles": eval_once(words, _build_shingles)}
        )
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]"), "")


def _build_shingles(words: Column) -> Column:
    return array_distinct(
        transform(
            index_range(size(words) - SHINGLE_WORDS + 1),
            lambda start: array_join(F.slice(words, start + 1, SHINGLE_WORDS), " "),
        )
    )


def _build_windows(words: Column) -> Column:
    return transform(
        index_range(size(words) - SHINGLE_WORDS + 1, WINDOW_STEP),
        lambda start: struct(
            start.alias("start"), F.slice(words, start + 1, WINDOW_WORDS).alias("words")
        ),
    )


def _extract_excerpts(words: Column) -> Column:
    return transform(
        "regions",
        lambda region: region.withField(
            "words", F.slice(words, region["first_word"] + 1, region["length"])
        ),
    )


def _explode_band_keys(df: DataFrame, n_bands: int, hashes_per_band: int) -> DataFrame:
    """Explode to one row per window and band, replacing `text` with `start` and the band `key`."""
    other_cols = [column for column in df.columns if column != "text"]
    windows = df.select(
        *other_cols, inline(eval_once(_split_words(col("text")), _build_windows))
    )

    def hash_shingle(pos: int) -> Column:
        # A text's last window may be short, in which case its last shingle is repeated.
        start = least(lit(pos), size("words") - SHINGLE_WORDS)
        return xxhash64(
            *(get("words", start + offset) for offset in range(SHINGLE_WORDS))
        )

    shingles = {f"shingle_{pos}": hash_shingle(pos) for pos in range(_WINDOW_SHINGLES)}
    minhashes = [
        least(*(xxhash64(col(name).bitwiseXOR(col("seed") + i)) for name in shingles))
        for i in range(hashes_per_band)
    ]
    seeds = sequence(lit(0), lit(n_bands * hashes_per_band - 1), lit(hashes_per_band))
    return (
        windows.withColumns(shingles)
        .withColumn("seed", explode(seeds))
        .select(*other_cols, "start", xxhash64(*minhashes).alias("key"))
    )
