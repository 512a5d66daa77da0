"""Test generic operators against brute-force implementations, including on skewed data."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, greatest, lit, pmod, spark_partition_id

from tests.builders import create_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows
from turnout.operators import similarity
from turnout.operators.components import connected_components
from turnout.operators.itemsets import find_frequent_itemsets
from turnout.operators.keyed import count_distinct_messages, first_by_key, last_by_key
from turnout.operators.overlap import build_overlap_edges, find_overlapping_pairs
from turnout.operators.pagerank import page_rank
from turnout.operators.proximity import EARTH_RADIUS_M, build_proximity_edges
from turnout.operators.sequences import with_previous_values, runs
from turnout.operators.similarity import find_similar_sets
from turnout.operators.skew import HotKeys, skew_safe_join
from turnout.session import setting


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


def test_first_and_last_by_key_return_whole_rows_with_nulls_first(spark):
    df = create_dataframe(
        spark,
        [
            ("a", 2, "x"),
            ("a", None, None),
            ("a", 3, None),
            (None, 1, "y"),
            (None, 1, "y"),
        ],
        "key string, at int, text string",
    )
    assert collect_sorted_rows(first_by_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", None, None),
    ]
    assert collect_sorted_rows(last_by_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", 3, None),
    ]


def test_count_distinct_messages_ignores_duplicates(spark, chance):
    offsets = [-65, -1, 0, 63, 64, 2**40, 2**63 - 1, *range(100)]
    rows = [(chance.randrange(2), chance.choice(offsets)) for _ in range(500)]
    messages_df = create_dataframe(spark, rows, "log_partition long, log_offset long")
    counts_df = count_distinct_messages(
        messages_df.withColumn("key", pmod("log_offset", lit(3))), ["key"]
    )
    assert dict(counts_df.collect()) == Counter(offset % 3 for _, offset in set(rows))


def test_only_hot_keys_are_salted(spark, as_if_large):
    df = spark.range(3000).select(greatest("id", lit(999)).alias("k"))
    (num_salt_buckets,) = HotKeys.of(df, ["k"]).pieces.values()
    assert 1000 / num_salt_buckets < 3000 / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, as_if_large, chance, how):
    keys = [7] * 20 + [8] * 10 + [None] * 10 + list(range(20))
    left_df = create_dataframe(
        spark, [(chance.choice(keys), i % 250) for i in range(300)], "k long, at int"
    )
    right_df = create_dataframe(
        spark, [(7, "a"), (7, "b"), (1, "c"), (None, "d")], "k long, text string"
    )
    assert collect_sorted_rows(
        skew_safe_join(left_df, right_df, ["k"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "k", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 6400, 1, 64).select((col("id") * 0).alias("k"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = skew_safe_join(duplicates_df, spark.range(3).toDF("k"), ["k"])
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 6400
    assert max(partition_sizes.values()) < 6400 / 3


def test_group_applies_same_aggregation_to_hot_and_regular_keys(
    spark, as_if_large, chance
):
    keys = [7] * 20 + [None] * 10 + list(range(30))
    df = create_dataframe(
        spark, [(chance.choice(keys), i % 50) for i in range(300)], "k long, v int"
    )

    def count_distinct_by_key(input_df):
        return input_df.distinct().groupBy("k").count()

    hot_keys = HotKeys.of(df, ["k"])
    assert all(not split_df.isEmpty() for split_df in hot_keys.split(df))
    assert collect_sorted_rows(
        hot_keys.group(df, count_distinct_by_key)
    ) == collect_sorted_rows(count_distinct_by_key(df))


def test_with_previous_values_forward_fills_across_partitions(spark, any_size, chance):
    keys = ["hot"] * 10 + [None] * 4 + list("abcdefghij")
    rows = [
        (chance.choice(keys), i, i if chance.random() < 0.03 else None)
        for i in range(400)
    ]
    expected = []
    row_counts = Counter()
    last_non_null = {}
    for key, i, value in rows:
        row_counts[key] += 1
        expected.append((key, i, value, row_counts[key], last_non_null.get(key)))
        last_non_null[key] = last_non_null.get(key) if value is None else value
    chance.shuffle(rows)
    result_df = with_previous_values(
        create_dataframe(spark, rows, "key string, at int, v int"),
        ["key"],
        ["at"],
        ["v"],
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_with_previous_values_orders_globally_without_keys(spark):
    result_df = with_previous_values(spark.range(99, -1, -1), [], ["id"], ["id"])
    assert collect_sorted_rows(result_df) == [
        (i, i + 1, i - 1 if i else None) for i in range(100)
    ]


def test_runs_ignores_duplicates_and_detects_reverted_values(spark, any_size, chance):
    values = [
        value
        for value in chance.choices("ab", k=30)
        for _ in range(chance.randint(1, 9))
    ]
    run_starts = [
        next(run) for _, run in groupby(enumerate(values), key=lambda row: row[1])
    ]
    rows = [(1, *row) for row in enumerate(values)] + [(1, *run_starts[3])] * 100
    result_df = runs(
        create_dataframe(spark, rows, "key int, at int, v string"), ["key"], ["at"], "v"
    )
    expected = [(position, *start) for position, start in enumerate(run_starts, 1)]
    assert collect_sorted_rows(result_df, "position", "at", "v") == expected


def test_connected_components_across_many_partitions(spark, any_size, chance):
    chain = list(pairwise(range(300)))
    star = [(leaf, 1000) for leaf in range(400, 600)]
    random_edges = [
        (chance.randrange(600, 900), chance.randrange(600, 900)) for _ in range(150)
    ]
    edges = chain + star + star + random_edges + [(-1, -1)]
    nodes = range(-2, 1001)
    result_df = connected_components(
        create_dataframe(spark, zip(nodes), "node long"),
        create_dataframe(spark, edges, "a long, b long"),
        150,
    )
    component_ids = _reference_components(nodes, edges)
    sizes = Counter(component_ids.values())
    assert collect_sorted_rows(result_df) == [
        (node, component_ids[node], sizes[component_ids[node]]) for node in nodes
    ]


def test_connected_components_without_edges(spark):
    result_df = connected_components(
        create_dataframe(spark, [("x",), ("",)], "node string"),
        create_dataframe(spark, [], "a string, b string"),
    )
    assert collect_sorted_rows(result_df) == [("", "", 1), ("x", "x", 1)]


def test_page_rank_with_dangling_and_isolated_nodes(spark, chance):
    nodes = range(-1, 30)
    weights = Counter((chance.randrange(15), chance.randrange(25)) for _ in range(60))
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(12):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    edges = [(*edge, weight) for edge, weight in weights.items()]
    result_df = page_rank(
        create_dataframe(spark, zip(nodes), "node long"),
        create_dataframe(spark, edges, "source long, target long, weight long"),
        steps=12,
    )
    assert_same_rows(collect_sorted_rows(result_df), scores.items())


def test_overlaps_with_item_shared_by_all_owners(spark, any_size, chance):
    items = {
        owner: {0, *chance.sample(range(1, 200), chance.randint(0, 3))}
        for owner in range(80)
    }
    items[80] = set(range(60))
    items |= {owner: {500, 501, chance.randrange(502, 505)} for owner in range(90, 100)}
    rows = [(owner, item) for owner in items for item in items[owner]]
    owner_items_df = create_dataframe(spark, rows, "owner long, item long")
    overlap_counts = {
        (a, b): len(items[a] & items[b]) for a, b in combinations(sorted(items), 2)
    }
    pairs = [pair for pair in overlap_counts if overlap_counts[pair] >= 2]

    result_df = find_overlapping_pairs(owner_items_df, tile_owners=3)
    assert collect_sorted_rows(result_df) == [
        (*pair, overlap_counts[pair]) for pair in pairs
    ]
    edges = collect_sorted_rows(build_overlap_edges(owner_items_df))
    assert _reference_components(items, edges) == _reference_components(items, pairs)


def test_proximity_edges_connect_points_across_antimeridian_and_at_pole(
    spark, any_size, chance
):
    points = [(51.5, 0.0)] * 40
    for _ in range(90):
        points.append((44 + chance.uniform(0, 0.004), -121 + chance.uniform(0, 0.006)))
        points.append(
            (chance.uniform(0, 0.005), (chance.uniform(-0.002, 0.002)) % 360 - 180)
        )
        points.append((90 - chance.uniform(0, 0.003), chance.uniform(-180, 180)))
    nodes = range(len(points))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if _haversine_metres(points[a], points[b]) <= 50
    ]
    rows = [(node, *point) for node, point in enumerate(points)]
    edges = collect_sorted_rows(
        build_proximity_edges(
            create_dataframe(spark, rows, "node long, lat double, lon double"), 50
        )
    )
    assert _reference_components(nodes, edges) == _reference_components(
        nodes, nearby_pairs
    )
    assert len(edges) < len(nearby_pairs)


@pytest.mark.parametrize("crowd", [6, 32])
def test_find_similar_sets_returns_all_matches_up_to_limit(
    spark, any_size, chance, crowd
):
    sets = [{"x", "y"}] * 30 + [
        set(chance.sample("abcdefghij", i % 7 + 1)) for i in range(90)
    ]
    # Large clusters share a common core, so matches depend on rare overlaps in the other items.
    for core_size, num_extras in ((5, 2), (7, 3), (14, 6)):
        for _ in range(60):
            extra_items = chance.sample(
                range(100, 100 + 12 * num_extras), num_extras + chance.randrange(2)
            )
            sets.append(
                {f"{core_size}-{item}" for item in [*range(core_size), *extra_items]}
            )
    sets += [set(chance.sample("ABCDEFGHIJKLMNOPQ", 7 + i % 3)) for i in range(150)]
    sets += [set(map(str, range(size))) for size in (6, 10, 11, 16, 17, 26, 28)]
    for size in (9, 11, 15, 16, 17, 20, 60):
        vocabulary = [f"t{number}" for number in range(size * 4 // 3)]
        sets += [set(chance.sample(vocabulary, size)) for _ in range(8)]

    def jaccard(a: int, b: int) -> Fraction:
        return Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))

    sets_df = create_dataframe(
        spark, enumerate(map(sorted, sets)), "id long, items array<string>"
    )
    matches = defaultdict(list)
    for set_id, match_id, score in find_similar_sets(
        sets_df, Fraction(3, 5), 5, crowd
    ).collect():
        assert score == pytest.approx(jaccard(set_id, match_id))
        matches[set_id].append(match_id)
    for set_id in range(len(sets)):
        similar_ids = {
            b
            for b in range(len(sets))
            if b != set_id and jaccard(set_id, b) >= Fraction(3, 5)
        }
        assert (
            len(matches[set_id])
            == len(similar_ids & set(matches[set_id]))
            == min(5, len(similar_ids))
        )


def test_candidate_pairs_scale_linearly_for_large_sets_with_small_vocabulary(
    spark, monkeypatch, chance
):
    original_join = similarity._meet_shortest
    candidate_counts = []

    def count_candidates_and_join(entries_df, *args):
        keyed_df = entries_df.select("key", "kind")
        candidate_counts.append(
            keyed_df.join(keyed_df.toDF("key", "other"), "key")
            .filter("kind < other")
            .count()
        )
        return original_join(entries_df, *args)

    monkeypatch.setattr(similarity, "_meet_shortest", count_candidates_and_join)
    for num_pairs in (100, 1000):
        samples = [chance.sample(range(1000), 20 + i % 20) for i in range(num_pairs)]
        sets = [
            sorted(map(str, subset))
            for items in samples
            for subset in (items[2:], items[:-2])
        ]
        sets_df = create_dataframe(
            spark, enumerate(sets), "id long, items array<string>"
        )
        matches = collect_sorted_rows(
            find_similar_sets(sets_df, Fraction(3, 5), 5), "id", "partner"
        )
        assert matches == [(set_id, set_id ^ 1) for set_id in range(len(sets))]
    assert candidate_counts[1] < 12 * candidate_counts[0]


def test_frequent_itemsets_respect_max_size(spark, chance):
    large_basket = [f"t{number:02d}" for number in range(40)]
    baskets = [large_basket] * 3 + [
        sorted(chance.sample("abcdefg", 3)) for _ in range(46)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    baskets_df = create_dataframe(
        spark, enumerate(baskets), "id long, items array<string>"
    )
    actual = {
        tuple(items): n
        for items, n in find_frequent_itemsets(baskets_df, len(baskets), 3, 3).collect()
    }
    assert actual == {items: n for items, n in counts.items() if n >= 3}


def _reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def _haversine_metres(point1, point2) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lat_term = math.sin((lat2 - lat1) / 2) ** 2
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, lat_term + lon_term)))
