"""Tests that skew-safe operators match their standard equivalents and distribute work evenly."""

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, when

from tellerlake.operators import skew
from tellerlake.operators.graph import connected_components, page_rank
from tellerlake.operators.skew import (
    SALT,
    HotKeys,
    copies,
    find_hot_keys,
    salted_join,
    add_salt,
)
from tellerlake.operators.timeline import Timeline, lead, forward_fill, lag, running_sum
from tests.support import collect_sorted_rows


def numbers(spark, column_names: str, rows):
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, column_names.split()))


@pytest.fixture(scope="module")
def facts(spark):
    keys = [1] * 200 + [None] * 100 + [-7] * 100 + list(range(200))
    return numbers(spark, "key n", ((key, n) for n, key in enumerate(keys)))


def test_hot_keys_are_detected_and_salted(facts, small_tasks):
    hot_keys = find_hot_keys(facts, "key")
    assert {key for key, _ in collect_sorted_rows(hot_keys.table)} == {1, None, -7}
    bucket_sizes_df = add_salt(facts, "key", hot_keys).groupBy("key", SALT).count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 24


def test_salting_distributes_duplicate_rows_deterministically(spark):
    hot_keys = HotKeys.of(numbers(spark, "key pieces", [(1, 100)]))
    salted_df = add_salt(
        spark.range(800, numPartitions=8).selectExpr("1 AS key"), "key", hot_keys
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(salted_df)
    assert len(set(collect_sorted_rows(salted_df))) > 4


@pytest.mark.parametrize("broadcast_keys", [10, 10_000])
def test_all_hot_keys_are_salted_regardless_of_broadcast_limit(
    spark, small_tasks, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(1_500 * 40).selectExpr("id % 1500 AS key", "id")
    hot_keys = find_hot_keys(df, "key")
    bucket_sizes_df = add_salt(df, "key", hot_keys).groupBy("key", SALT).count()
    assert hot_keys.count == 1_500
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 24


def test_hot_key_detection_uses_full_composite_key(spark, small_tasks):
    df = spark.range(900).selectExpr("1 AS account", "id AS commit")
    key_columns = ["account", "commit"]
    assert copies(df, key_columns, find_hot_keys(df, *key_columns)).count() == 900


@pytest.mark.parametrize("how", ["inner", "left", "right", "semi", "anti"])
def test_salted_join_matches_standard_join_for_arbitrary_hot_keys(spark, facts, how):
    lookup_df = numbers(
        spark, "key v", [(1, 1), (1, 2), (2, 3), (None, 4), (500, 5), (500, 5)]
    )
    bucket_counts = {1: 400, 2: 9, None: 3, -7: 4, 500: 6, 2**62: 2}
    hot_keys = HotKeys.of(numbers(spark, "key pieces", bucket_counts.items()))
    assert collect_sorted_rows(
        salted_join(facts, lookup_df, "key", how, hot_keys)
    ) == collect_sorted_rows(facts.join(lookup_df, "key", how))


def test_full_joins_cannot_be_salted(facts):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, facts, "key", "full")


@pytest.mark.parametrize(
    "cuts", [{1: [5, 5, 5, 17, 40], -2: [-9, 3, 1000]}, {1: list(range(60))}]
)
def test_timeline_matches_window_partitioned_by_key(spark, cuts):
    rng = Random(3)
    df = numbers(
        spark,
        "key position tie value",
        (
            (rng.choice([1, 1, -2, 3]), n // 3, n, rng.randrange(-9, 9))
            for n in range(150)
        ),
    )
    sparse_column = when(col("value") == 0, col("tie"))
    result_df = Timeline("key", "position", cuts).annotate(
        df,
        ["tie"],
        total=running_sum("value"),
        before=lag("value"),
        after=lead("value"),
        known=forward_fill(sparse_column),
    )
    window = Window.partitionBy("key").orderBy("position", "tie")
    window_exprs = [
        F.sum("value"),
        F.lag("value"),
        F.lead("value"),
        last(sparse_column, True),
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select("*", *(expr.over(window) for expr in window_exprs))
    )


def test_timeline_fit_balances_buckets_for_skewed_positions(spark):
    df = numbers(spark, "key position", [(1, n**5) for n in range(2_000)] + [(2, 0)])
    timeline = Timeline.fit(df, "key", "position", piece_rows=200)
    assert list(timeline.cuts) == [1]
    assert (
        df.groupBy("key", timeline.piece()).count().agg(F.max("count")).first()[0] < 400
    )


def test_as_of_join_with_most_events_at_one_position(spark, small_tasks):
    versions = [(1, position, position * 10) for position in (2, 50, 51, 80)] + [
        (2, 60, 7)
    ]
    events = [(1, 50, n) for n in range(300)] + [(n % 3 + 1, n, -n) for n in range(100)]
    events_df = numbers(spark, "key position id", events)
    timeline = Timeline.fit(events_df, "key", "position")
    assert timeline.cuts[1].count(50) > 1

    def get_version_as_of(key, position):
        return max(
            ((p, v) for k, p, v in versions if k == key and p <= position),
            default=[None],
        )

    result_df = timeline.as_of(
        events_df, numbers(spark, "key position value", versions), "value"
    )
    assert collect_sorted_rows(result_df) == [
        (k, p, id, get_version_as_of(k, p)[-1]) for k, p, id in sorted(events)
    ]


def test_connected_components_of_chain_star_and_isolated_edges(spark, small_tasks):
    chain = Random(1).sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((2**62, leaf) for leaf in range(1_000, 1_200))]
    edges += [(5_000, 5_001), (5_001, 5_000), (6_000, 6_000)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(numbers(spark, "x y", edges))
    ):
        nodes_by_component[component].add(node)
    expected = [{5_000, 5_001}, {2**62, *range(1_000, 1_200)}, set(chain)]
    assert sorted(nodes_by_component.values(), key=len) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_page_rank_matches_reference_implementation(spark, small_tasks):
    rng = Random(2)
    edges = [
        (rng.choice([0, rng.randrange(50)]), rng.randrange(5, 90), rng.randint(1, 99))
        for _ in range(200)
    ]
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        inflow = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for source, target, weight in edges:
            inflow[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}

    ranks_df = page_rank(
        numbers(spark, "source target weight", edges), iterations=6, damping=0.85
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(scores, rel=1e-10)
