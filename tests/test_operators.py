"""Test operators against reference implementations and check partition balance under key skew."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    spark_partition_id,
)

from tallyline.operators import minhash
from tallyline.operators.components import connected_components
from tallyline.operators.cooccurrence import nearest_items
from tallyline.operators.edits import one_edit_pairs
from tallyline.operators.joins import (
    BROADCAST_CONFIG_KEY,
    HotKeys,
    Lookup,
    RepeatedJoin,
    aggregate_by,
    lookup_join,
)
from tallyline.operators.kmeans import assign_clusters
from tallyline.operators.ordering import number_rows, running_totals
from tallyline.operators.pagerank import page_rank
from tallyline.operators.pairs import pairs_between, pairs_within
from tallyline.operators.ranking import latest_per_key, top_k, top_k_per_group
from tallyline.session import ROWS_PER_TASK_SETTING
from tallyline.sources.layouts import RATINGS
from tallyline.workspace import checkpoint
from tests import brute_force
from tests.support import (
    to_multiset,
    make_df,
    lines,
    physical_plan,
    session_with_settings,
)


def make_skewed_df(spark, n_rows=6000):
    """Build a DataFrame where 80% of rows have key 0 and a few have a null key."""
    key_expr = (
        "CASE WHEN id % 5 != 0 THEN 0 WHEN id % 1000 != 0 THEN id % 47 END AS key"
    )
    return spark.range(0, n_rows, numPartitions=12).selectExpr("id", key_expr)


def largest_partition_share(df) -> float:
    partition_sizes = to_multiset(df.select(spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_plain_join(spark, large, how):
    lookup_rows = [
        (0, "hot"),
        (0, "again"),
        (1, "cold"),
        (99, "unused"),
        (None, "none"),
    ]
    for session, join_node in ((spark, "BroadcastHashJoin"), (large, "SortMergeJoin")):
        facts = make_skewed_df(session)
        lookup = make_df(session, lookup_rows, "key bigint, name string")
        joined = lookup_join(facts, lookup, "key", how)
        assert join_node in physical_plan(joined)
        assert to_multiset(joined) == to_multiset(facts.join(lookup, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(large):
    facts = make_skewed_df(large)
    lookup = large.range(47).toDF("key")
    assert largest_partition_share(facts.join(lookup, "key")) > 0.8
    assert largest_partition_share(lookup_join(facts, lookup, "key")) < 0.65


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_join_adds_partitions_without_changing_result(spark, how):
    session = session_with_settings(
        spark, {BROADCAST_CONFIG_KEY: -1, ROWS_PER_TASK_SETTING: 500}
    )
    facts = make_skewed_df(session)
    lookup = session.range(30).toDF("key")
    joined = lookup_join(facts, lookup, "key", how)
    assert joined.rdd.getNumPartitions() > 6
    assert to_multiset(joined) == to_multiset(facts.join(lookup, "key", how))


def test_aggregate_by_handles_hot_and_null_keys(large):
    def count_groups(df):
        return df.groupBy("key", col("id") % 7).count()

    assert to_multiset(
        aggregate_by(make_skewed_df(large), "key", count_groups)
    ) == to_multiset(count_groups(make_skewed_df(large)))


def test_hot_key_detection_parses_only_sampled_lines(large):
    hot_key_lines = lines(large, ["1::7::4::0"] * 5000)
    fail_if_unsampled = expr(
        "if(xxhash64(line_id) % 100 = 0, line, raise_error('parsed'))"
    )
    ratings = RATINGS.valid(
        checkpoint(hot_key_lines).withColumn("line", fail_if_unsampled)
    )
    joined = lookup_join(
        ratings, make_df(large, [(1, "x")], "user_id int, name string"), "user_id"
    )
    assert len(HotKeys.find(joined, ["movie_id"]).hashes) == 1


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_CONFIG_KEY, "10000")
    assert Lookup(session.range(10).selectExpr("id", "'short' AS text")).is_small
    assert not Lookup(
        session.range(10).selectExpr("id", "repeat('long', 500) AS text")
    ).is_small


def test_repeated_join_shuffles_only_lookup_side(large):
    with RepeatedJoin(make_skewed_df(large), "key") as join:
        assert join(Lookup(large.range(47).toDF("key"))).count() == 5994
        plan = physical_plan(join(Lookup(large.range(3).toDF("key"))))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_top_k_applies_limit_before_shuffle(large):
    top_overall = top_k(make_skewed_df(large), [desc("id")], 2)
    assert "TakeOrderedAndProject" in physical_plan(top_overall)
    assert [row.id for row in top_overall.collect()] == [5999, 5998]
    top_per_key = top_k_per_group(make_skewed_df(large), ["key"], ["id"], 2)
    assert "row_number(), 2, Partial" in physical_plan(top_per_key)
    assert top_per_key.filter("key = 0").collect() == [(1, 0, 1), (2, 0, 2)]


def test_top_k_per_group_above_window_group_limit_threshold(large):
    top_per_key = top_k_per_group(make_skewed_df(large), ["key"], ["id"], 1500).filter(
        "key = 0"
    )
    hot_ids = [row.id for row in make_skewed_df(large).collect() if row.key == 0]
    assert top_per_key.collect() == [
        (id_, 0, rank) for rank, id_ in enumerate(hot_ids[:1500], 1)
    ]


def test_latest_per_key_keeps_null_from_latest_row(spark):
    df = make_df(spark, [(1, 2, None), (1, 1, 5)], "key int, line_id int, views int")
    assert latest_per_key(df, ["key"], ["views"]).collect() == [(1, None)]


def test_number_rows_spreads_hot_key_across_partitions(large):
    numbered = number_rows(make_skewed_df(large).dropna(), ["key", desc("id")], "n")
    expected = sorted(
        make_skewed_df(large).dropna().collect(), key=lambda row: (row.key, -row.id)
    )
    assert numbered.collect() == [(*row, n) for n, row in enumerate(expected, 1)]
    assert largest_partition_share(numbered) < 0.5


def test_running_totals_accumulate_across_range_partitions(large):
    df = make_skewed_df(large).dropna()
    ids_by_key = brute_force.group_by_key(
        sorted((row.key, row.id) for row in df.collect())
    )
    expected = {
        id_: total
        for ids in ids_by_key.values()
        for id_, total in zip(ids, accumulate(ids))
    }
    totals = running_totals(df, "key", ["id"], {"total": col("id")})
    assert dict(totals.select("id", "total").collect()) == expected


def test_pairs_within_spreads_large_group_across_partitions(large):
    groups = {"big": range(60), "small": range(3), "alone": [5]}
    members = [(group, member) for group in groups for member in groups[group]]
    pairs = pairs_within(
        make_df(large, members, "group string, member int"), chunk_size=4
    )
    assert to_multiset(pairs) == Counter(
        p for ids in groups.values() for p in combinations(ids, 2)
    )
    assert largest_partition_share(pairs) < 0.5
    shuffles = [
        line for line in physical_plan(pairs).splitlines() if "Exchange hash" in line
    ]
    assert shuffles and all("chunk_" in shuffle for shuffle in shuffles)


def test_pairs_between_expands_group_links_to_member_pairs(spark):
    members = make_df(spark, [(n % 3, n) for n in range(30)], "group int, member int")
    links = make_df(
        spark, [(0, 0, "same"), (2, 1, "near")], "group_a int, group_b int, kind string"
    )
    kinds = {(0, 0): "same", (1, 2): "near", (2, 1): "near"}
    expected = [
        (kinds.get((a % 3, b % 3)), a, b) for a, b in combinations(range(30), 2)
    ]
    assert to_multiset(pairs_between(members, links, chunk_size=3)) == to_multiset(
        p for p in expected if p[0]
    )


@pytest.mark.parametrize("min_shared, chunk_size", [(1, 1000), (4, 5)])
def test_nearest_items_handles_hot_item_and_chunked_baskets(
    large, min_shared, chunk_size
):
    rng = random.Random(5)
    sizes = [59, 59, 40, *(n % 9 for n in range(90))]
    baskets = [[0, *rng.sample(range(1, 60), size)] for size in sizes]
    basket_items = [(item, n) for n, basket in enumerate(baskets) for item in basket]
    actual = nearest_items(
        make_df(large, basket_items, "item int, basket int"), 5, min_shared, chunk_size
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.nearest_neighbors(
            brute_force.sets_by_key(basket_items), 5, min_shared
        )
    )


def collect_one_edit_pairs(spark, scoped_texts):
    rows = [(n, *scoped_text) for n, scoped_text in enumerate(scoped_texts)]
    pairs = one_edit_pairs(make_df(spark, rows, "id int, scope string, text string"))
    return to_multiset(sorted(pair) for pair in pairs.collect())


def test_one_edit_pairs_matches_brute_force_on_short_strings(spark):
    texts = sorted(
        "".join(p) for size in range(1, 5) for p in product("aé😀", repeat=size)
    )
    expected = [
        pair for pair in combinations(texts, 2) if brute_force.edit_distance(*pair) == 1
    ]
    scoped_texts = [("", text) for text in texts] + [("other", "aa")]
    assert collect_one_edit_pairs(spark, scoped_texts) == to_multiset(expected)


def test_one_edit_pairs_finds_edit_at_any_position_in_long_strings(spark):
    rng, pairs = random.Random(1), []
    for size, positions in [(n, range(n + 1)) for n in (32, 33, 65)] + [
        (1089, [0, 33, 700, 1089])
    ]:
        for pos, n_removed in product(positions, (0, 1)):
            text = "".join(rng.choices("abcé", k=size))
            pairs.append(sorted([text, text[:pos] + "😀" + text[pos + n_removed :]]))
    assert collect_one_edit_pairs(
        spark, [("", text) for pair in pairs for text in pair]
    ) == to_multiset(pairs)


def test_one_edit_pairs_handles_100k_character_strings(spark):
    texts = ["abcdé" * 20_000 + suffix for suffix in ("", "x", "y")]
    assert collect_one_edit_pairs(spark, [("", text) for text in texts]) == to_multiset(
        combinations(texts, 2)
    )


def find_minhash_candidates(spark, sets):
    elements = [(set_id, element) for set_id in sets for element in sets[set_id]]
    return minhash.candidate_pairs(
        make_df(spark, elements, "set_id int, element int"), 32, 6
    )


def test_adding_sets_preserves_existing_candidate_pairs(spark):
    sets = {n: random.Random(n).sample(range(30), 22) for n in range(300)}
    subset_pairs = to_multiset(
        find_minhash_candidates(spark, {n: sets[n] for n in range(25)})
    )
    assert 100 < len(subset_pairs) < 25 * 24 / 2
    assert (
        to_multiset(find_minhash_candidates(spark, sets).filter("b < 25"))
        == subset_pairs
    )


def test_large_near_duplicate_cluster_yields_each_candidate_pair_once(spark):
    similar_sets = {n: [*range(-40, 0), n] for n in range(750)}
    counts = (
        find_minhash_candidates(spark, similar_sets)
        .agg(count("*"), count_distinct("a", "b"))
        .first()
    )
    assert counts == (750 * 749 // 2,) * 2


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(501, 700))]
    edges += [(800, 801), (801, 802), (802, 800), (801, 800), (800, 800)]
    components = connected_components(make_df(spark, edges, "source int, target int"))
    nodes_by_component = brute_force.sets_by_key(
        components.select("component", "node").collect()
    )
    nodes = {node for edge in edges for node in edge}
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        nodes, edges
    )


@pytest.mark.parametrize("steps", [1, 3])
def test_page_rank_handles_dangling_and_isolated_nodes(large, steps):
    adjacency = {0: [1, 2], 1: [2], 2: [0, 3], 3: [], 4: [], 5: [0]}
    edges = make_df(
        large,
        [(a, b) for a in adjacency for b in adjacency[a]],
        "source long, target long",
    )
    scores = page_rank(large.range(6).toDF("node"), edges, steps, 0.85)
    assert dict(scores.collect()) == pytest.approx(
        brute_force.page_rank(adjacency, steps)
    )


@pytest.mark.parametrize("n_different", [1, 4])
def test_kmeans_uses_one_cluster_per_distinct_point_up_to_k(spark, n_different):
    points = [([0.0, 1.0],)] * 300 + [([10.0**-n, 1.0],) for n in range(1, n_different)]
    assignments = assign_clusters(
        make_df(spark, points, "point array<double>"), "point", 4
    ).collect()
    assert len(assignments) == len(points)
    assert len({row.cluster_id for row in assignments} & {0, 1, 2, 3}) == n_different
