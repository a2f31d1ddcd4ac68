"""Test operators against brute-force references on skewed data, where one key has about half the rows."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from funnelmart.operators import graph, joins, overlap, ranking, scoring
from funnelmart.runtime import create_small_df
from tests.support import assert_rows_equal, collect_tuples

POINT_SCHEMA = "key STRING, t BIGINT, v BIGINT"


def points(seed, count=300, span=200, values=(1, 2, 3)):
    rng = random.Random(seed)
    keys = ["hot"] * 4 + ["a", "A", "", "b"]
    return [
        (rng.choice(keys), rng.randrange(-span, span), rng.choice(values))
        for _ in range(count)
    ]


def deduplicate_by_key_and_time(rows):
    return list({row[:2]: row for row in rows}.values())


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_upsert_overwrites_and_never_deletes(spark):
    target = create_small_df(
        spark, [(1, "old"), (2, "old"), (None, "old")], "k INT, v STRING"
    )
    updates = create_small_df(
        spark, [(2, None), (3, "new"), (None, "new")], "k INT, v STRING"
    )
    assert_rows_equal(
        joins.upsert(target, updates, ["k"]),
        [(1, "old"), (2, None), (3, "new"), (None, "new")],
    )
    assert_rows_equal(joins.missing_rows(target, updates, ["k"]), [(3, "new")])


def test_explode_range_distributes_large_range_across_partitions(spark):
    df = joins.explode_range(
        create_small_df(spark, [(0,), (1,), (250_001,)], "n BIGINT"), F.col("n"), "i"
    )
    assert_rows_equal(
        df.groupBy("n").agg(F.count("*"), F.count_distinct("i"), F.max("i")),
        [(1,) * 4, (250_001,) * 4],
    )
    assert df.select(F.spark_partition_id()).distinct().count() > 4


def test_running_sums_include_ties(spark):
    rows = points(1)
    bucket = F.floor(F.col("t") / 7)
    sums_df = ranking.running_sums(
        create_small_df(spark, rows, POINT_SCHEMA),
        ["key"],
        "t",
        bucket,
        {"s": F.col("v")},
    )
    expected = [
        (key, t, sum(v for k, u, v in rows if k == key and u <= t))
        for key, t, _ in rows
    ]
    assert_rows_equal(sums_df.select("key", "t", "s"), expected)


def test_global_running_sums_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).withColumn("v", F.col("id") % 7)
    sums_df, totals = ranking.global_running_sums(
        df, [F.desc("v"), F.col("id")], {"n": F.lit(1), "s": F.col("v")}
    )
    sorted_ids = sorted(range(500), key=lambda i: (-(i % 7), i))
    expected = zip(
        sorted_ids, itertools.count(1), itertools.accumulate(i % 7 for i in sorted_ids)
    )
    assert_rows_equal(sums_df.select("id", "n", "s"), expected)
    assert totals == {"n": 500, "s": sum(i % 7 for i in sorted_ids)}


def test_exact_median(spark):
    rows = [
        *points(2, span=10**6),
        *points(3, span=3),
        ("pair", 1, 0),
        ("pair", 10**9, 0),
        ("one", 0, 0),
    ]
    medians = ranking.exact_median(
        create_small_df(spark, [*rows, ("one", None, 0)], POINT_SCHEMA), ["key"], "t"
    )
    expected = [
        (key, len(group), float(statistics.median(t for t, _ in group)))
        for key, group in group_by_key(rows).items()
    ]
    assert_rows_equal(medians, expected)


def test_running_sums_match_for_nested_and_flat_buckets(spark):
    df = create_small_df(spark, points(4), POINT_SCHEMA)
    bucket = F.floor(F.col("t") / 3)
    sums = {"s": F.col("v")}
    nested_df, flat_df = (
        ranking.running_sums(df, ["key"], "t", bucket, sums, coarsening)
        for coarsening in (7, 0)
    )
    assert_rows_equal(nested_df, flat_df)


@pytest.mark.parametrize(("k", "depth"), [(1, 1), (4, 3)])
def test_best_targets_matches_brute_force(spark, k, depth):
    rng = random.Random(k)
    postings = [
        (f, t, float(rng.choice([0, 1, 1, 2, 30])))
        for f in range(12)
        for t in rng.sample(range(40), 1 + 3 * f)
    ]
    terms = [
        (q, f, float(rng.randint(1, 2)))
        for q in range(60)
        for f in rng.sample(range(13), 1 + q % 5)
    ]
    excluded = {(rng.randrange(60), rng.randrange(40)) for _ in range(400)}
    scores = defaultdict(Counter)
    for (query, feature, weight), (posting_feature, target, value) in itertools.product(
        terms, postings
    ):
        if feature == posting_feature and (query, target) not in excluded:
            scores[query][target] += weight * value
    expected = [
        (query, rank, *scored_target)
        for query, target_scores in scores.items()
        for rank, scored_target in enumerate(
            sorted(target_scores.items(), key=lambda item: (-item[1], item[0]))[:k], 1
        )
    ]
    top_k_df = scoring.best_targets(
        create_small_df(spark, terms, "query INT, feature INT, weight DOUBLE"),
        create_small_df(spark, postings, "feature INT, target INT, value DOUBLE"),
        k,
        create_small_df(spark, excluded, "query INT, target INT"),
        depth,
    )
    assert_rows_equal(top_k_df, expected)


def reference_connected_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, [node]) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {members for members in component_by_node.values() if len(members) > 1}


@pytest.mark.parametrize("seed", [1, 2])
def test_sparse_edges_preserve_connected_components(spark, seed):
    rng = random.Random(seed)
    sets = {
        n: {
            int(rng.paretovariate(0.35)) % 150
            for _ in range(rng.choice([1, 2, 2, 3, 6]))
        }
        for n in range(150)
    }
    sets |= {200 + n: {300 + n // 2, 400 + n // 2, 500 + n // 3} for n in range(20)}
    pairs = [
        (a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) > 1
    ]
    df = create_small_df(
        spark, [(n, element) for n in sets for element in sets[n]], "s INT, e INT"
    )
    assert reference_connected_components(
        collect_tuples(overlap.link_overlapping_sets(df, "s", "e"))
    ) == reference_connected_components(pairs)


def test_edge_count_is_linear_for_two_bulk_orders(spark):
    orders = F.array(F.lit(-1), F.lit(-2), F.col("id"), F.col("id") + 1)
    edges = overlap.link_overlapping_sets(
        spark.range(100_000).withColumn("e", F.explode(orders)), "id", "e"
    )
    assert (
        edges.count() < 1_000_000
        and edges.filter("target = 0").select("source").distinct().count() == 100_000
    )


def generate_overlapping_sets(seed, count):
    """Generate small sets of rare elements, most of which also contain at least one of three hot elements."""
    rng = random.Random(seed)
    hot_elements = [-1, -2, -3]
    return {
        set_id: {
            *rng.sample(range(40), rng.randint(1, 9)),
            *rng.sample(hot_elements, rng.randint(0, 3)),
        }
        for set_id in range(count)
    }


def create_membership_df(spark, sets):
    return create_small_df(
        spark,
        [(set_id, e) for set_id, elements in sets.items() for e in elements],
        "s BIGINT, e BIGINT",
    )


def test_finds_sets_sharing_at_least_two_elements(spark):
    sets = generate_overlapping_sets(10, 700)
    expected = [
        (a, b, n)
        for a, b in itertools.combinations(sets, 2)
        if (n := len(sets[a] & sets[b])) >= 2
    ]
    assert_rows_equal(
        overlap.find_overlapping_sets(create_membership_df(spark, sets), "s", "e"),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(3, 10), 5), (Fraction(1, 2), 1), (Fraction(1), 1)],
)
def test_find_similar_sets_matches_brute_force(spark, threshold, min_size):
    sets = generate_overlapping_sets(11, 300) | {
        300: set(range(200)),
        301: set(range(60, 200)),
        302: set(range(60)),
    }
    eligible_ids = [set_id for set_id in sets if len(sets[set_id]) >= min_size]
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(eligible_ids, 2)
    )
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared >= threshold * n_union
    ]
    assert expected
    assert_rows_equal(
        overlap.find_similar_sets(
            create_membership_df(spark, sets), "s", "e", threshold, min_size
        ),
        expected,
    )


def test_find_similar_sets_pairs_large_sets_sharing_only_frequent_elements(spark):
    """Each set contains a prefix of a common list plus elements shared only with its duplicate."""
    rng = random.Random(13)
    sizes = [(rng.randint(10, 70), rng.randint(0, 90)) for _ in range(60)] + [
        (30, 35),
        (30, 35),
    ]
    sets = {
        2 * n
        + copy_index: {
            *range(n_common),
            *range(1000 * (n + 1), 1000 * (n + 1) + n_rare),
        }
        for n, (n_common, n_rare) in enumerate(sizes)
        for copy_index in (0, 1)
    }
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    )
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if 10 * n_shared >= 3 * n_union
    ]
    assert_rows_equal(
        overlap.find_similar_sets(
            create_membership_df(spark, sets), "s", "e", Fraction(3, 10)
        ),
        expected,
    )


def test_element_in_every_set_does_not_cause_join_explosion(spark):
    """A self-join of the 200,000 sets containing element -1 would produce twenty billion pairs."""
    unique_elements = [F.col("s") * 4 + offset for offset in range(4)]
    sets_df = (
        spark.range(200_000)
        .toDF("s")
        .select("s", F.explode(F.array(F.lit(-1), *unique_elements)).alias("e"))
    )
    duplicate_df = sets_df.filter("s = 0").withColumn("s", F.lit(-7))
    assert collect_tuples(
        overlap.find_overlapping_sets(sets_df.union(duplicate_df), "s", "e")
    ) == [(-7, 0, 5)]
    assert collect_tuples(
        overlap.find_similar_sets(
            sets_df.union(duplicate_df), "s", "e", Fraction(3, 10)
        )
    ) == [(-7, 0, 5, 1.0)]


def test_connected_components_with_chain_star_and_isolated_nodes(spark):
    chain = random.Random(12).sample(range(-50, 250), 300)
    star = [(leaf, 1050) for leaf in range(1000, 1100)]
    edges = create_small_df(
        spark,
        [*itertools.pairwise(chain), *star, *star[:5], (2000, 2000)],
        "source INT, target INT",
    )
    expected = (
        [(n, -50) for n in chain]
        + [(n, 1000) for n, _ in star]
        + [(2000, 2000), (2001, 2001)]
    )
    nodes = create_small_df(spark, [row[:1] for row in expected], "node INT")
    assert_rows_equal(graph.connected_components(nodes, edges), expected)


@pytest.mark.parametrize(
    ("iterations", "lane_size"), [(0, 100), (1, 100), (7, 100), (3, 1)]
)
def test_pagerank_with_dangling_and_isolated_nodes(spark, iterations, lane_size):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (3, 0, 2), (3, 2, 2)]
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in range(5)
    }
    scores = dict.fromkeys(out_weights, 1 / 5)
    for _ in range(iterations):
        dangling_share = (
            sum(scores[node] for node in out_weights if not out_weights[node]) / 5
        )
        scores = {
            node: 0.15 / 5
            + 0.85
            * (
                dangling_share
                + sum(scores[s] * w / out_weights[s] for s, t, w in edges if t == node)
            )
            for node in out_weights
        }
    edges_df = create_small_df(
        spark, edges, "source BIGINT, target BIGINT, weight BIGINT"
    )
    assert_rows_equal(
        graph.pagerank(
            spark.range(5).toDF("node"), edges_df, iterations, lane_size=lane_size
        ),
        scores.items(),
    )


def test_ancestry_with_deep_chain_and_cycles(spark):
    parents = (
        {0: None}
        | {n: n - 1 for n in range(1, 150)}
        | {200 + n: 200 + (n + 1) % 7 for n in range(7)}
    )
    parents |= {210: 203, 211: 210, 300: 300, 400: 999, 401: 400}
    expected = []
    for node in parents:
        lineage = [node]
        while parents[lineage[-1]] in parents and parents[lineage[-1]] not in lineage:
            lineage.append(parents[lineage[-1]])
        next_parent = parents[lineage[-1]]
        expected.append(
            (
                node,
                lineage,
                (
                    "rooted"
                    if next_parent is None
                    else "cycle" if next_parent in parents else "orphan"
                ),
            )
        )
    ancestry_df = graph.ancestry(
        create_small_df(spark, parents.items(), "node INT, parent INT")
    )
    assert_rows_equal(ancestry_df.select("node", "lineage", "status"), expected)
