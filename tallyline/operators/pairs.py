"""Pair generation within and between groups, for results that require enumerating the pairs.

Groups are split into chunks of bounded size, and each pair of chunks (a tile) is an independent
unit of work. Tiles are generated from chunk ids and then joined with each chunk's members. This
spreads the pairs of a large group across many tasks, and no task holds the entire group.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from tallyline.operators.joins import Lookup
from tallyline.session import shuffle_partitions
from tallyline.workspace import checkpoint

CHUNK_SIZE = 256


def pairs_within(members: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return each group's pairs (`a`, `b`) with a < b, given distinct (`group`, `member`) rows."""
    chunk_counts = _chunk_counts(
        members.groupBy("group").count().filter("count > 1"), chunk_size
    )
    group_pairs = chunk_counts.rows.select("*", "*").toDF(
        "group_a", "n_chunks_a", "group_b", "n_chunks_b"
    )
    return _expand(group_pairs, _chunks(members, chunk_counts))


def pairs_between(
    members: DataFrame, group_pairs: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Expand pairs of groups into pairs of their members (`a`, `b`), with a < b.

    `members` has (`group`, `member`) rows, with each member in one group. `group_pairs` lists each
    pair once, as `group_a` and `group_b`, which may be equal. Its other columns are preserved.
    """
    group_pairs = checkpoint(group_pairs)
    paired_groups = group_pairs.select(
        explode(array("group_a", "group_b")).alias("group")
    ).distinct()
    group_sizes = (
        members.groupBy("group").count().join(paired_groups, "group", "left_semi")
    )
    chunk_counts = _chunk_counts(group_sizes, chunk_size)
    for side in "ab":
        group_pairs = chunk_counts.renamed(f"group_{side}", f"n_chunks_{side}").attach(
            group_pairs, f"group_{side}"
        )
    return _expand(group_pairs, _chunks(members, chunk_counts))


def _chunk_counts(group_sizes: DataFrame, chunk_size: int) -> Lookup:
    return Lookup(
        group_sizes.select("group", ceil(col("count") / chunk_size).alias("n_chunks"))
    )


def _chunks(members: DataFrame, chunk_counts: Lookup) -> DataFrame:
    return checkpoint(
        chunk_counts.attach(members, "group")
        .groupBy("group", pmod(xxhash64("member"), "n_chunks").alias("chunk"))
        .agg(collect_list("member").alias("members"))
    )


def _expand(group_pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    tiles = group_pairs
    for side, first_chunk in (("a", "0L"), ("b", "if(group_a = group_b, chunk_a, 0L)")):
        join_keys = [f"group_{side}", f"chunk_{side}"]
        chunk_ids = expr(f"explode(sequence({first_chunk}, n_chunks_{side} - 1))")
        side_chunks = chunks.toDF(*join_keys, f"members_{side}").hint("merge")
        tiles = tiles.withColumn(f"chunk_{side}", chunk_ids).join(
            side_chunks, join_keys
        )
    tile_keys = ["group_a", "chunk_a", "group_b", "chunk_b"]
    return (
        tiles.repartition(shuffle_partitions(tiles.sparkSession), *tile_keys)
        .withColumn("a", explode("members_a"))
        .withColumn("b", explode("members_b"))
        .filter("group_a != group_b OR chunk_a != chunk_b OR a < b")
        .withColumns({"a": least("a", "b"), "b": greatest("a", "b")})
        .drop(*tile_keys, "n_chunks_a", "n_chunks_b", "members_a", "members_b")
    )
