"""Find all pairs of texts at edit distance 1 without an all-pairs comparison.

Two texts differ by one substitution if deleting that position from both makes them equal, and by
one insertion if a deletion turns the longer into the shorter. Each text therefore emits a hash for
every single-character deletion, and an equi-join on the hashes finds the pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    sequence,
    sqrt,
    substr,
    when,
    xxhash64,
)

from tallyline.operators.joins import salted_join
from tallyline.session import shuffle_partitions

_MIN_SEGMENT = 32


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair (`text_a`, `text_b`) with the same scope and edit distance 1 exactly once.

    `texts` must have a unique `id` for each distinct `scope` and non-empty `text`. It is read more
    than once, so it should be checkpointed. Edit distance is measured in code points.
    """
    repartitioned = texts.repartition(shuffle_partitions(texts.sparkSession), "id")
    base_keys = _deletion_keys(repartitioned, n_inserted=0)
    all_keys = base_keys.unionByName(_deletion_keys(repartitioned, n_inserted=1))
    candidates = (
        salted_join(
            all_keys, base_keys.selectExpr("id AS a", "key"), "key", origin="id"
        )
        .withColumnRenamed("id", "b")
        .filter("a < b OR is_longer")
        .groupBy("a", "b", "is_longer")
        .agg(F.min("position").alias("position"))
    )
    # The final check only filters out hash collisions. Unlike levenshtein, it runs in linear time.
    position = col("position")
    expected_text = when(col("is_longer"), col("text_a")).otherwise(
        _delete_char_at("text_a", position)
    )
    text_lookup = texts.select("id", "scope", "text")
    return (
        candidates.join(text_lookup.toDF("a", "scope_a", "text_a"), "a")
        .join(text_lookup.toDF("b", "scope_b", "text_b"), "b")
        .filter("scope_a = scope_b")
        .filter(expected_text == _delete_char_at("text_b", position))
        .select("text_a", "text_b")
    )


def _deletion_keys(texts: DataFrame, n_inserted: int) -> DataFrame:
    """Generate join keys and deletion positions to match texts `n_inserted` characters shorter.

    Hashing the full text for every deletion would take quadratic time. Instead, a long text is
    split into segments of about sqrt(length) characters. The prefix and suffix around each segment
    are hashed once, and deletions are applied within the segment.
    """
    target_length = F.length("text") - n_inserted
    step = greatest(lit(_MIN_SEGMENT), sqrt(target_length).cast("int"))
    start = col("start")
    length = col("step") + n_inserted
    prefix = left("text", start - 1)
    suffix = substr("text", start + length)
    segments = (
        texts.withColumns({"width": target_length, "step": step})
        .filter("width > 0")
        .withColumn("start", explode(sequence(lit(1), "width", "step")))
        .select(
            "id",
            "start",
            xxhash64("scope", "width", "start", prefix, suffix).alias("outside"),
            substr("text", start, length).alias("inside"),
        )
    )
    # A `gap` of 0 deletes nothing, producing the key that matches deletions from longer texts.
    delete_pos = col("gap")
    key = xxhash64(
        "outside",
        lit(0) if n_inserted else delete_pos,
        _delete_char_at("inside", delete_pos),
    )
    delete_positions = sequence(lit(n_inserted), F.length("inside"))
    return segments.withColumn("gap", explode(delete_positions)).select(
        "id",
        key.alias("key"),
        (start + delete_pos - 1).alias("position"),
        lit(n_inserted > 0).alias("is_longer"),
    )


def _delete_char_at(text_col: str, position: Column) -> Column:
    return concat(left(text_col, position - 1), substr(text_col, position + 1))
