"""MinHash LSH for finding candidate pairs of similar sets, and their exact Jaccard similarity.

Sets are given as distinct (`set_id`, `element`) rows and are never collected into one row. Two sets
with Jaccard similarity s match on a band of r hashes with probability s ** r, and are candidates if
they match on any band (Broder 1997; Indyk and Motwani 1998), independently of all other sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyline.operators.joins import HotKeys, Lookup, cluster_by, lookup_join
from tallyline.operators.pairs import pairs_between, pairs_within
from tallyline.workspace import Scratch, checkpoint


def candidate_pairs(
    elements: DataFrame, n_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return distinct pairs (`a`, `b`) that match on a band. `elements` should be checkpointed."""
    with Scratch(elements.sparkSession) as scratch:
        signatures = scratch.store(
            _compute_signatures(elements, n_bands, hashes_per_band)
        )
        members = _bucket_members(signatures, n_bands * signatures.count(), scratch)
    return _dedup_band_pairs(pairs_within(members))


def sets_with_a_match(
    elements: DataFrame, n_bands: int, hashes_per_band: int, min_similarity: float
) -> DataFrame:
    """Return each `set_id` that reaches `min_similarity` in at least one of its `candidate_pairs`.

    One match per set is enough, so this avoids enumerating all pairs in a cluster of similar sets.
    Identical sets are deduplicated before bucketing. Each set is first compared with the lowest
    `set_id` in each of its buckets, and only unmatched sets are compared with all other members.
    Pairs are pruned by a similarity upper bound before their elements are joined in. `elements`
    should be checkpointed.
    """

    def get_matched_ids(pairs: DataFrame) -> DataFrame:
        similar = exact_similarity(pairs, elements).filter(
            col("similarity") >= min_similarity
        )
        return similar.select(explode(array("a", "b")).alias("set_id"))

    with Scratch(elements.sparkSession) as scratch:
        signatures = scratch.store(
            _compute_signatures(elements, n_bands, hashes_per_band)
        )
        fingerprints = signatures.groupBy("fingerprint").agg(
            expr("min(set_id) original"), expr("count(*) n")
        )
        labeled = Lookup(fingerprints.filter("n > 1").drop("n")).attach(
            signatures, "fingerprint", "left"
        )
        duplicate_ids = checkpoint(
            labeled.filter("original IS NOT NULL").select("set_id")
        )
        deduplicated = labeled.filter("set_id = nvl(original, set_id)")
        members = _bucket_members(deduplicated, n_bands * signatures.count(), scratch)

    may_match = _similarity_upper_bound() >= min_similarity
    members = members.withColumn("set_id", col("member.set_id"))
    sketches = members.selectExpr(
        "group", "struct(set_id, member.outline AS outline) AS a"
    )
    representatives = sketches.groupBy("group").agg(F.min("a").alias("b"))
    first_pass_pairs = lookup_join(sketches, representatives, "group").filter(may_match)
    first_pass_pairs = first_pass_pairs.selectExpr("a.set_id AS a", "b.set_id AS b")
    matched_ids = duplicate_ids.union(
        get_matched_ids(first_pass_pairs.filter("a != b").distinct())
    )
    matched_lookup = Lookup(matched_ids.distinct().withColumn("is_settled", lit(True)))

    flagged = matched_lookup.attach(members, "set_id", "left").selectExpr(
        "group AS bucket", "is_settled IS NULL AS is_open", "member"
    )
    group_pairs = (
        flagged.filter("is_open")
        .select("bucket", explode(array(lit(True), lit(False))).alias("is_open"))
        .selectExpr(
            "xxhash64(bucket, true) AS group_a", "xxhash64(bucket, is_open) AS group_b"
        )
        .distinct()
    )
    remaining_pairs = pairs_between(
        flagged.selectExpr("xxhash64(bucket, is_open) AS group", "member"), group_pairs
    )
    second_pass_pairs = _dedup_band_pairs(remaining_pairs.filter(may_match))
    return (
        matched_lookup.rows.select("set_id")
        .union(get_matched_ids(second_pass_pairs))
        .distinct()
    )


def _compute_signatures(
    elements: DataFrame, n_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per set with its `fingerprint`, LSH `buckets` and `outline`.

    `outline` is a sketch: the set's size and a 128-bit parity bitmap in which each element flips
    one bit.
    """

    def build_bucket_expr(band: int) -> str:
        min_hashes = (
            f"min(xxhash64(xxhash64(code, {band}), {n}))"
            for n in range(hashes_per_band)
        )
        return f"xxhash64({', '.join(min_hashes)})"

    bit_mask = "shiftleft(1L, int(code & 63))"
    sketch = struct(
        expr("count(*) AS size"),
        expr(f"bit_xor(if(code < 0, {bit_mask}, 0)) AS low"),
        expr(f"bit_xor(if(code < 0, 0, {bit_mask})) AS high"),
    )
    buckets = expr(
        f"array({', '.join(map(build_bucket_expr, range(1, n_bands + 1)))}) AS buckets"
    )
    return (
        cluster_by(elements, "set_id")
        .withColumn("code", xxhash64("element"))
        .groupBy("set_id")
        .agg(
            fingerprint("element").alias("fingerprint"),
            sketch.alias("outline"),
            buckets,
        )
    )


def _similarity_upper_bound() -> Column:
    """Return an upper bound on the Jaccard similarity of `a` and `b`.

    Each bit that differs between their sketches implies an element that is in only one set.
    """
    a, b = col("a.outline"), col("b.outline")
    hamming_distance = sum(
        bit_count(a[word].bitwiseXOR(b[word])) for word in ("low", "high")
    )
    min_sym_diff = greatest(hamming_distance, F.abs(a["size"] - b["size"]))
    return (a["size"] + b["size"] - min_sym_diff) / (
        a["size"] + b["size"] + min_sym_diff
    )


def _bucket_members(
    signatures: DataFrame, n_banded_rows: int, scratch: Scratch
) -> DataFrame:
    """Return a (`group`, `member`) row per bucket and set, excluding single-set buckets."""
    banded = signatures.select("set_id", explode("buckets").alias("bucket"))
    hot_buckets = HotKeys.find(banded, ["bucket"])
    # A hot bucket is known to hold multiple sets, so its rows need not share a window partition.
    bucket_window = Window.partitionBy(
        "bucket", when(hot_buckets.is_hot(), col("set_id"))
    )
    is_shared = hot_buckets.is_hot() | (count("*").over(bucket_window) > 1)

    def filter_shared_buckets(pass_filter: Column) -> DataFrame:
        partitioned = hot_buckets.gather(banded.filter(pass_filter))
        return partitioned.withColumn("is_shared", is_shared).filter("is_shared")

    # Include each member's lower bucket ids, to deduplicate pairs on their first shared bucket.
    member_expr = (
        "struct(set_id, outline, slice(buckets, 1, n_before) AS earlier) AS member"
    )
    return checkpoint(
        scratch.store_in_passes(filter_shared_buckets, "bucket", n_banded_rows)
        .groupBy("set_id")
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
        .join(signatures.select("set_id", "outline").hint("merge"), "set_id")
        .selectExpr("*", "posexplode(buckets) AS (n_before, group)")
        .selectExpr("group", member_expr)
    )


def _dedup_band_pairs(pairs: DataFrame) -> DataFrame:
    unique_pairs = pairs.filter("NOT arrays_overlap(a.earlier, b.earlier)")
    return unique_pairs.selectExpr("a.set_id AS a", "b.set_id AS b")


def fingerprint(element_col: str) -> Column:
    """Return a 128-bit aggregate hash of a set's distinct elements, to detect identical sets."""
    return concat_ws(
        "/", *(bit_xor(xxhash64(lit(seed), element_col)) for seed in range(2))
    )


def exact_similarity(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute `n_shared` and the Jaccard `similarity` for distinct pairs of sets (`a`, `b`).

    Tolerates skew on `b`: one set may be the `b` of any number of pairs. Disjoint pairs are dropped.
    """
    candidates = Lookup(pairs)
    elements_a, elements_b = (
        elements.withColumnRenamed("set_id", side) for side in "ab"
    )
    lookup_b = Lookup(
        lookup_join(elements_b, candidates.rows.select("b").distinct(), "b")
    )
    overlaps = (
        lookup_b.attach(
            candidates.attach(elements_a, "a"), ["b", "element"], "left_semi"
        )
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared"))
        .join(elements_a.groupBy("a").agg(count("*").alias("size_a")), "a")
    )
    sizes_b = lookup_b.rows.groupBy("b").agg(count("*").alias("size_b"))
    return lookup_join(overlaps, sizes_b, "b").selectExpr(
        "a", "b", "n_shared", "n_shared / (size_a + size_b - n_shared) AS similarity"
    )
