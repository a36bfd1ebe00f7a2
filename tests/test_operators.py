"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, zeroifnull

from cartlake.operators import baskets as basket_module
from cartlake.operators.baskets import Baskets
from cartlake.operators.components import component_roots
from cartlake.operators.expectations import (
    Action,
    Expectation,
    ExpectationFailed,
    broken_rules,
    enforce,
    is_accepted,
    is_rejected,
    rule_counts,
)
from cartlake.operators.joins import lookup, filter_by_batch_keys
from cartlake.operators.keyed import (
    earliest_per_key,
    latest_per_key,
    top_per_key,
    upsert_latest,
    upsert_replace,
)
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.sequences import (
    Sequences,
    following,
    max_before,
    overall,
    previous,
    sum_before,
)
from cartlake.operators.spans import END, START, merge_spans, with_span_start
from tests.support import assert_rows, at, executed_plan, make_df, collect_rows

VERSIONS_SCHEMA = "key string, sequence int, value string"


def nulls_lowest(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True)
@given(
    rows=strategies.lists(
        strategies.tuples(
            strategies.sampled_from(["a", "b", None]),
            strategies.sampled_from([1, 2, None]),
            strategies.sampled_from(["", "z", "\uff5e", "\U0001f600", None]),
        ),
        min_size=6,
    ),
    cut=strategies.integers(0, 6),
)
def test_upsert_latest_is_independent_of_batch_boundaries_and_replays(spark, rows, cut):
    first_df = make_df(spark, rows[:cut], VERSIONS_SCHEMA)
    second_df = make_df(spark, rows[cut:], VERSIONS_SCHEMA)
    target_df = latest_per_key(first_df, ["key"], ["sequence"])
    for batch_df in (second_df, first_df):
        target_df = upsert_latest(target_df, batch_df, ["key"], ["sequence"])
    assert_rows(
        target_df, {row[0]: row for row in sorted(rows, key=nulls_lowest)}.values()
    )


@pytest.mark.parametrize(
    "columns", [["key"], ["sequence", "key"], ["key", "b"], ["c"]], ids="-".join
)
def test_latest_per_key_projection_matches_full_row_result(spark, columns):
    rng = random.Random(1)
    rows = [
        (rng.randrange(20), *(rng.choice([0, 1, None]) for _ in range(4)))
        for _ in range(200)
    ]
    df = make_df(spark, rows, "key int, a int, sequence int, b int, c int")
    latest_df = latest_per_key(df, ["key"], ["sequence"])
    assert_rows(
        latest_per_key(df, ["key"], ["sequence"], columns),
        collect_rows(latest_df.select(*columns)),
    )


def test_earliest_version_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        [("a", 1, "x"), ("a", None, "y"), (None, 2, "x"), (None, 2, None)],
        VERSIONS_SCHEMA,
    )
    assert_rows(
        earliest_per_key(df, ["key"], ["sequence"]), [("a", None, "y"), (None, 2, None)]
    )


def test_upsert_replace_overwrites_with_older_rows_and_never_matches_null_keys(spark):
    target_df = make_df(
        spark, [("a", 2, "new"), ("b", 1, "kept"), (None, 1, "first")], VERSIONS_SCHEMA
    )
    source_df = make_df(
        spark,
        [("a", 1, "old"), ("c", 1, "added"), (None, 1, "second")],
        VERSIONS_SCHEMA,
    )
    assert_rows(
        upsert_replace(target_df, source_df, ["key"]).select("value"),
        [("old",), ("kept",), ("added",), ("first",), ("second",)],
    )


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(1000).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in executed_plan(top_df)
    assert_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])


def test_lookup_null_safe_join_is_opt_in(spark):
    left = make_df(spark, [(1,), (None,)], "key int")
    right = make_df(spark, [(1, 10), (None, 20)], "key int, value int")
    assert_rows(lookup(left, right, "key"), [(1, 10), (None, None)])
    assert_rows(lookup(left, right, "key", nulls_match=True), [(1, 10), (None, 20)])
    assert_rows(lookup(left, right, "key", "left_anti"), [(None,)])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    left = spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )
    right = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("value"))
    )
    assert "skew=true" in executed_plan(
        lookup(left, right, "key", how).groupBy("key").agg(expr("sum(id + value)"))
    )


@pytest.mark.parametrize("words", [1, 2**20], ids=["saturated bitmap", "sparse bitmap"])
def test_filter_by_batch_keys_returns_exactly_the_matching_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr("cartlake.operators.joins.BITMAP_ROWS", words)
    target_df = spark.range(3000).selectExpr(
        "string(nullif(id % 1000, 0)) AS key", "id"
    )
    batch_df = spark.range(600).selectExpr("string(nullif(id % 300 * 7, 0)) AS key")
    expected = [
        (str(n % 1000), n) for n in range(3000) if n % 1000 and n % 1000 % 7 == 0
    ]
    assert_rows(target_df.transform(filter_by_batch_keys(batch_df, "key")), expected)


RULES = (
    Expectation("positive", "x > 0"),
    Expectation("named", "name IS NOT NULL", Action.FAIL),
    Expectation("small", "x < 10", Action.WARN),
)


def test_null_rule_results_count_as_violations(spark):
    df = make_df(
        spark, [(1, "a"), (50, "b"), (0, "c"), (None, None)], "x int, name string"
    )
    counts_df = rule_counts(df, RULES)
    assert_rows(
        counts_df,
        [("positive", "drop", 2, 2), ("named", "fail", 3, 1), ("small", "warn", 2, 2)],
    )
    assert_rows(df.where(is_accepted(RULES)), [(1, "a"), (50, "b")])
    assert_rows(
        df.where(is_rejected(RULES)).select(broken_rules(RULES)),
        [("positive",), ("named,positive",)],
    )


def test_only_fail_rules_raise(spark):
    enforce(
        make_df(spark, [(0, "dropped"), (50, "warned")], "x int, name string"), RULES
    )
    with pytest.raises(ExpectationFailed, match="2 rows break rule named"):
        enforce(make_df(spark, [(1, None), (0, None)], "x int, name string"), RULES)


def make_skewed_rows(spark, keys=("hot",) * 6 + ("a", "z", "zz", None, None)):
    rng = random.Random(3)
    rows = [
        (rng.choice(keys), index * 3 - 100, rng.choice([None, None, *range(20)]))
        for index in range(300)
    ]
    rng.shuffle(rows)
    return rows, make_df(spark, rows, "key string, place bigint, value bigint")


def assert_matches_native_windows(sequences: Sequences, df, keys: list[str]) -> None:
    actual = sequences.with_measures(
        a=previous("value"),
        b=following("value"),
        c=sum_before("value"),
        d=max_before("value"),
        e=overall(F.sum, "value"),
    )
    window = Window.partitionBy(*keys).orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.sum("value").over(Window.partitionBy(*keys)),
    )
    assert_rows(actual.rows, map(tuple, expected_df.collect()))


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_slicing_matches_native_windows(spark, many_slices, keys):
    _, df = make_skewed_rows(spark)
    sequences = Sequences.by_range(df, keys, ["place"])
    assert (
        sequences.sliced.groupBy(*keys, "_slice").count().agg(F.max("count")).first()[0]
        < 60
    )
    assert_matches_native_windows(sequences, df, keys)
    outside_range = ~col("place").between(0, 600)
    assert_matches_native_windows(
        sequences.where(outside_range), df.where(outside_range), keys
    )


def test_small_groups_use_native_windows(spark):
    _, df = make_skewed_rows(spark)
    sequences = Sequences.by_range(df, ["key"], ["place"])
    assert "Join" not in executed_plan(
        sequences.with_measures(before=previous("value")).rows
    )
    assert_matches_native_windows(sequences, df, ["key"])


def test_single_slice_matches_native_windows(spark):
    _, df = make_skewed_rows(spark)
    assert_matches_native_windows(Sequences.by_range(df, [], ["place"]), df, [])


def test_sliced_keys_are_capped_at_partition_count_without_losing_rows(
    spark, many_slices, settings
):
    settings({"spark.sql.shuffle.partitions": 2})
    _, df = make_skewed_rows(spark)
    sequences = Sequences.by_range(df, ["key"], ["place"])
    assert_rows(
        sequences.sliced.where("_slice IS NOT NULL").select("key").distinct(),
        [("hot",), (None,)],
    )
    assert_matches_native_windows(sequences, df, ["key"])


def test_block_slicing_matches_native_windows(spark):
    _, df = make_skewed_rows(spark, keys=("hot", "hot", "hot", "a"))
    assert_matches_native_windows(
        Sequences.by_block(df, ["key"], "place", 10), df, ["key"]
    )


def test_exact_quantiles(spark, many_slices):
    rows, df = make_skewed_rows(spark)
    groups = defaultdict(list)
    for key, _, value in rows:
        if value is not None:
            groups[key].append(value)
    probs = {"least": 0, "median": 0.5, "high": 0.93, "greatest": 1}
    assert_rows(
        exact_quantiles(df, ["key"], "value", probs),
        [
            (
                key,
                len(x),
                float(np.mean(x)),
                *np.quantile(x, [*probs.values()]).tolist(),
            )
            for key, x in groups.items()
        ],
    )


def test_span_merge_is_order_independent_with_inclusive_gap(spark):
    rng = random.Random(5)
    gap = timedelta(minutes=10)
    jitter = timedelta(microseconds=1)
    events = [
        (
            rng.choice(["hot", "hot", None]),
            at("2024-01-01") + gap / 2 * rng.randrange(150) + jitter * rng.randrange(2),
        )
        for _ in range(150)
    ]
    spans, labelled = [], []
    for key, time in sorted(events, key=nulls_lowest):
        if not spans or spans[-1][0] != key or time - spans[-1][2] > gap:
            spans.append([key, time, time, 0])
        spans[-1][2:] = time, spans[-1][3] + 1
        labelled.append((key, time, spans[-1][1]))

    def build_spans(rows):
        schema = f"key string, {START} timestamp, {END} timestamp, events bigint"
        events_df = make_df(spark, [(key, time, time, 1) for key, time in rows], schema)
        return merge_spans(events_df, ["key"], gap, events=F.sum)

    merged_df = merge_spans(
        build_spans(events[:70]).union(build_spans(events[70:])),
        ["key"],
        gap,
        events=F.sum,
    )
    assert_rows(merged_df, map(tuple, spans))
    assert_rows(
        with_span_start(
            make_df(spark, events, "key string, time timestamp"), ["key"], "time", gap
        ),
        labelled,
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = list(range(400))
    random.Random(7).shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [edges[0], (500, 500), (501, None)]
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_rows(component_roots(make_df(spark, edges, "a int, b int")), expected)


def test_basket_metrics_with_overlapping_bulk_baskets(spark, monkeypatch):
    monkeypatch.setattr(basket_module, "_TILE_SIZE", 7)
    rng = random.Random(11)
    basket_items = [
        rng.sample(range(40), size)
        for size in [1, 2, 2, 3, 4] * 12 + [12, 15, 15, 20, 25]
    ] + [[99]]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    df = make_df(
        spark, [*rows, *rows[:9], (0, None), (None, 1)], "basket int, item int"
    )
    baskets = Baskets(df, "basket", "item", bulk_size=4)

    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    assert_rows(
        baskets.frequent_pairs(3),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 3],
    )

    weights = np.zeros((40, 40))
    for a, b in (pair for items in basket_items for pair in permutations(items, 2)):
        weights[a, b] += 1
    graph = baskets.graph()
    assert_rows(
        graph.neighbour_counts(), enumerate(np.count_nonzero(weights, axis=1).tolist())
    )

    scores = np.full(40, 1 / 40)
    for _ in range(3):
        scores = 0.15 / 40 + 0.85 * (scores / weights.sum(axis=1)) @ weights
    assert_rows(graph.page_rank(3, 0.85), enumerate(scores.tolist()))


def test_two_large_baskets_avoid_pairwise_expansion(spark):
    """Enumerating all item pairs would produce twenty billion rows."""
    df = spark.range(200_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    baskets = Baskets(
        df.union(make_df(spark, [(2, 0), (2, 1), (2, -1)], "basket long, item long")),
        "basket",
        "item",
    )
    assert_rows(baskets.frequent_pairs(3), [(0, 1, 3)])
    degree_counts_df = (
        baskets.graph().neighbour_counts().groupBy("neighbour_count").count()
    )
    assert_rows(degree_counts_df, [(2, 1), (100_000, 2), (99_999, 99_998)])


def test_large_basket_is_not_rescanned_per_bulk_basket(spark):
    """Rescanning the large basket for each bulk basket would process two billion rows."""
    large_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    bulk_df = spark.range(200_000).selectExpr(
        "id div 10 AS basket", "if(id % 2 = 0, id div 2, -id) AS item"
    )
    graph = Baskets(large_df.union(bulk_df), "basket", "item", bulk_size=8).graph()
    assert_rows(
        graph.neighbour_counts().groupBy("neighbour_count").count(),
        [(9, 100_000), (100_004, 100_000)],
    )


def test_partially_overlapping_bulk_baskets_avoid_pairwise_expansion(spark):
    """Most items belong to a unique subset of the 16 baskets, so enumerating pairs would produce billions of rows."""
    masks = np.random.default_rng(3).integers(1, 2**16, 30_000)
    rows = [
        (basket, item)
        for item, mask in enumerate(masks.tolist())
        for basket in range(16)
        if mask >> basket & 1
    ]
    graph = Baskets(
        make_df(spark, rows, "basket int, item int"), "basket", "item"
    ).graph()
    assert_rows(
        graph.neighbour_counts(),
        enumerate(int(np.count_nonzero(masks & mask)) - 1 for mask in masks),
    )
