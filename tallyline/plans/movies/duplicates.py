"""Duplicate detection for movies listed under multiple ids, which splits their ratings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    translate,
)

from tallyline.operators.edits import one_edit_pairs
from tallyline.operators.pairs import pairs_between
from tallyline.plans.movies.catalog import movie_titles
from tallyline.workspace import checkpoint


def normalize_title(title: Column) -> Column:
    """Lowercase ASCII letters and remove ASCII punctuation, whitespace and the word `the`.

    `The Glass Forest (1992)` and `Glass Forest, The (1992)` both become `glassforest1992`.
    """
    lowercased = translate(title, ascii_uppercase, ascii_lowercase)
    words = split(lowercased, r"[\p{ASCII}&&[^a-z0-9]]")
    return array_join(array_remove(words, "the"), "")


def match_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Return all pairs of movie ids whose normalized titles are within edit distance 1.

    The titles must contain the same digits, so remakes and numbered sequels do not match. Each
    distinct normalized title is matched once, regardless of how many ids share it.
    """
    normalized = checkpoint(
        movie_titles(movies)
        .select(
            normalize_title(col("title")).alias("group"),
            col("movie_id").alias("member"),
        )
        .filter("group != ''")
    )
    distinct_titles = checkpoint(
        normalized.groupBy(col("group").alias("text"))
        .agg(count("*").alias("n_movies"))
        .withColumn("scope", regexp_replace("text", "[^0-9]+", ""))
        .withColumn("id", monotonically_increasing_id())
    )
    exact_matches = distinct_titles.filter("n_movies > 1").select(
        "text", "text", lit(0)
    )
    fuzzy_matches = one_edit_pairs(distinct_titles).select("text_a", "text_b", lit(1))
    title_pairs = exact_matches.union(fuzzy_matches).toDF(
        "group_a", "group_b", "distance"
    )
    return pairs_between(normalized, title_pairs).selectExpr(
        "a AS movie_id_a", "b AS movie_id_b", "distance"
    )
