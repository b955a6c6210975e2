"""Cluster near-duplicate documents using a multi-index Hamming join on MinHash signatures.

Two documents are linked if their shingle sets have a Jaccard similarity of at least 75%, and each
connected component is a duplicate group. `hamming` puts every pair of close signatures in a shared
bucket, and `near_links` verifies each link on the full shingle sets. Buckets are never truncated,
yet the work stays linear in the size of a group:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket member is compared with the bucket's first member, which links most near duplicates.
3. If a bucket still spans several components, its cross-component pairs are compared in tiles.
   Common boilerplate can fill a bucket with otherwise unrelated documents, so a shingle count
   filter first prunes those that cannot have a link there, with no loss of recall.

Rows with a null `doc_id` are dropped. Null texts and texts without words are never linked. Rows
that share a `doc_id` each get a result, and all of them are kept if any one is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
)

from tallyline.llm.batches import map_values
from tallyline.llm.corpus import select_docs_with_id
from tallyline.llm.hamming import PROBE_SHIFT, explode_probe_keys
from tallyline.llm.near_links import confirmed_links
from tallyline.llm.shingles import SKETCH_TYPE, hash_shingles, sketch_texts
from tallyline.operators.components import connected_components
from tallyline.operators.joins import Lookup, lookup_join, salted_join
from tallyline.session import shuffle_partitions
from tallyline.workspace import materialize_to_parquet

MIN_SIMILARITY_PERCENT = 75
# Shingles per tile side. Short documents get a minimum weight, which bounds the rows per tile.
TILE_SHINGLES = 1 << 19
_MIN_WEIGHT = 128


def find_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Each group is identified by its smallest `doc_id`, and that document is kept. The similarity
    threshold `percent` can be raised but not lowered. Tile size does not affect the result.
    """
    if not MIN_SIMILARITY_PERCENT <= percent <= 100:
        raise ValueError(
            f"the index finds similarities from {MIN_SIMILARITY_PERCENT} to 100 percent"
        )
    texts = select_docs_with_id(docs)
    sketch = map_values(col("text"), sketch_texts, SKETCH_TYPE).alias("sketch")
    sketches = materialize_to_parquet(
        texts.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    unique_sets = materialize_to_parquet(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_docs"))
    )
    groups = _find_duplicate_groups(
        unique_sets.drop("digest", "n_docs"), texts, percent, tile_shingles
    )

    representatives = unique_sets.filter("n_docs > 1").selectExpr(
        "digest", "doc_id AS node"
    )
    nodes = lookup_join(sketches.drop("signature"), representatives, "digest", "left")
    nodes = nodes.withColumn("node", coalesce("node", "doc_id"))
    return (
        lookup_join(nodes, groups, "node", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(smallest, node) AS component_id")
        .withColumn("kept", expr("doc_id = component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the rows with the smallest `doc_id` in each duplicate group, preserving all columns."""
    keep_flags = (
        find_near_duplicates(docs, percent)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    return lookup_join(
        rows, keep_flags.filter("NOT kept"), "doc_id", "left_anti"
    ).select("row.*")


def _find_duplicate_groups(
    signatures: DataFrame, texts: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Map each linked document (`node`) to the `smallest` id in its group."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    # Each row explodes into 120 keys, so partitions must be much smaller than a file split.
    repartitioned = signatures.repartition(
        shuffle_partitions(signatures.sparkSession), "doc_id"
    )
    members = _bucket_members(
        explode_probe_keys(repartitioned.select("doc_id", weight, "signature"))
    )
    links = confirmed_links(
        _build_first_member_tiles(members), signatures, texts, percent
    )
    component_lookup = Lookup(connected_components(links).toDF("doc_id", "component"))

    labelled = component_lookup.attach(
        members.filter("n_members > 2"), "doc_id", "left"
    ).select(
        "key", "doc_id", "weight", coalesce("component", "doc_id").alias("component")
    )
    buckets = _find_unresolved_buckets(labelled, tile_shingles)
    if buckets.totals["n_crowded"]:
        labelled = _prune_isolated_docs(buckets.attach(labelled, "key"), texts, percent)
        buckets = _find_unresolved_buckets(labelled, tile_shingles)
    tiles = _build_cross_component_tiles(buckets.attach(labelled, "key"), tile_shingles)
    links = confirmed_links(tiles, signatures, texts, percent)
    components = materialize_to_parquet(
        connected_components(links.union(component_lookup.rows))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(components, min_ids, "component").select("node", "smallest")


def _bucket_members(keys: DataFrame) -> DataFrame:
    """Return each bucket's members except its `first`, along with the bucket size `n_members`."""
    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("first"), expr("count(*) n_members")
    )
    members = salted_join(keys, buckets.filter("n_members > 1"), "key", origin="doc_id")
    return materialize_to_parquet(members.filter("doc_id != first"))


def _build_first_member_tiles(members: DataFrame) -> DataFrame:
    """Build a two-row tile for each distinct pair of a document and its bucket's first member."""
    return (
        members.select("first", "doc_id")
        .distinct()
        .selectExpr(
            "xxhash64(first, doc_id) AS tile", "posexplode(array(first, doc_id))"
        )
        .selectExpr(
            "tile",
            "col AS doc_id",
            "col AS component",
            "0L AS probe",
            "pos = 0 AS on_left",
            "pos = 1 AS on_right",
        )
    )


def _find_unresolved_buckets(members: DataFrame, tile_shingles: int) -> Lookup:
    """Find buckets that span multiple components and compute how to split them into parts.

    Each part fits one side of a tile. As many parts as possible hold only members of the bucket's
    `largest` component. These *pure* parts do not need to be compared with each other.
    """
    return Lookup(
        members.groupBy("key", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("key")
        .agg(
            F.max(struct("weight", "component")).alias("top"),
            F.sum("weight").alias("total"),
        )
        .filter("total > top.weight")
        .selectExpr(
            "key",
            "top.component AS largest",
            "top.weight AS largest_weight",
            f"top.weight DIV {tile_shingles} AS n_pure",
            f"ceil(total / {tile_shingles}) AS n_parts",
            f"total - top.weight > {tile_shingles} AS is_crowded",
        ),
        n_crowded=count_if("is_crowded"),
    )


def _prune_isolated_docs(
    members: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Drop documents in oversized buckets that share too few shingles with other components."""
    oversized = members.filter("is_crowded")
    member_texts = lookup_join(
        texts, oversized.select("doc_id", "component").distinct(), "doc_id"
    )
    hashes = map_values(col("text"), hash_shingles, "array<long>")
    sets = materialize_to_parquet(
        member_texts.select("doc_id", "component", hashes.alias("set"))
    )
    shingles = sets.selectExpr(
        "doc_id", "component", "size(set) AS n", "explode(set) AS shingle"
    )
    shared_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS bridges")
    )
    candidates = (
        lookup_join(
            shingles, shared_flags.filter("bridges").select("shingle"), "shingle"
        )
        .groupBy("doc_id", "n")
        .count()
        .filter(f"100 * count >= {percent}L * n")
    )
    retained = lookup_join(oversized, candidates, "doc_id", "left_semi")
    retained = retained.unionByName(members.filter("NOT is_crowded"))
    return materialize_to_parquet(
        retained.select("key", "doc_id", "weight", "component")
    )


def _build_cross_component_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles covering every cross-component pair in each unresolved bucket."""
    pure_part = f"pmod(xxhash64(doc_id), largest_weight) DIV {tile_shingles}"
    mixed_part = "n_pure + pmod(xxhash64(key, doc_id), n_parts - n_pure)"
    part = (
        f"if(component = largest AND {pure_part} < n_pure, {pure_part}, {mixed_part})"
    )
    return (
        members.withColumn("part", expr(part))
        .withColumn(
            "other",
            expr("explode(sequence(if(part < n_pure, n_pure, 0), n_parts - 1))"),
        )
        .selectExpr(
            "xxhash64(key, least(part, other), greatest(part, other)) AS tile",
            "doc_id",
            "component",
            f"shiftright(key, {PROBE_SHIFT}) AS probe",
            "part <= other AS on_left",
            "part >= other AS on_right",
        )
    )
