"""Connected components and PageRank over edges between integer nodes.

Each iteration is written to shared scratch space, which truncates lineage and limits recomputation
after executor loss to one step. High-degree nodes are handled by partial aggregation and salting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tellerlake.operators import graph_task
from tellerlake.operators.frames import empty_frame, estimated_bytes, named_struct
from tellerlake.operators.skew import (
    SALT,
    HotKeys,
    copies,
    find_hot_keys,
    salted_join,
    add_salt,
)
from tellerlake.runtime import (
    cached,
    checkpoint,
    materialize,
    rows_per_task,
    register_pickle_by_value,
    shuffle_partitions,
)

register_pickle_by_value(graph_task)

_MIN_TASK_BYTES = 2**17


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column edge list, ignoring self-loops.

    The component ID is an arbitrary node of that component. The graph is reduced by randomized
    contraction (Boegeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash, which removes a constant fraction of the nodes per pass, even along a long chain.
    Once the remaining edges fit in one task, they are labelled in a single partition.
    """
    remaining_edges = _simple_edges(edges.toDF("a", "b"))
    leaders_by_pass: list[DataFrame] = []
    while not leaders_by_pass or remaining_edges.count() > rows_per_task(
        edges.sparkSession
    ):
        leaders = _choose_leaders(remaining_edges, seed=len(leaders_by_pass))
        remaining_edges = _simple_edges(_contract_edges(remaining_edges, leaders))
        leaders_by_pass.append(leaders)

    labels = remaining_edges.coalesce(1).mapInArrow(
        graph_task.label_components, "node bigint, component bigint"
    )
    for leaders in reversed(leaders_by_pass):
        joined = salted_join(
            leaders, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
        labels = materialize(labels, "components")
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``(node, score)`` for edges ``(source, target, weight)`` with positive weights.

    Scores start equal and sum to 1. Rank lost to damping or dangling nodes (those with no outgoing
    edge) is redistributed evenly across all nodes as a base score.
    """
    weights = materialize(
        edges.groupBy("source", "target").agg(
            F.sum("weight").cast("double").alias("weight")
        ),
        "weights",
    )
    nodes = weights.select(explode(array("source", "target")).alias("node")).distinct()
    node_count = max(nodes.count(), 1)
    hot = find_hot_keys(weights, "source")
    join_keys = ["node", SALT] if hot else ["node"]
    transitions = _normalise_edge_weights(weights, hot, join_keys)

    inflow = empty_frame(edges.sparkSession, "node bigint, inflow double")
    base = 1 / node_count
    with cached(transitions):
        for _ in range(iterations):
            source_inflow = copies(inflow, "node", hot) if hot else inflow
            inflow = checkpoint(
                transitions.hint("merge")
                .join(source_inflow, join_keys, "left")
                .groupBy(col("target").alias("node"))
                .agg(F.sum(damping * _score(base) * col("share")).alias("inflow"))
            )
            base = (1 - (inflow.agg(F.sum("inflow")).first()[0] or 0)) / node_count
    return nodes.join(inflow, "node", "left").select(
        "node", _score(base).alias("score")
    )


def _score(base: float) -> Column:
    return coalesce("inflow", lit(0.0)) + base


def _normalise_edge_weights(
    weights: DataFrame, hot: HotKeys, join_keys: list[str]
) -> DataFrame:
    """Normalise weights per source as ``share``, partitioned and sorted once for all iterations."""
    out_weights = weights.groupBy("source").agg(F.sum("weight").alias("sent"))
    transitions = salted_join(
        weights, out_weights, "source", hot=hot, distinct=True
    ).selectExpr("source AS node", "target", "weight / sent AS share")
    num_partitions = 1 + estimated_bytes(weights) // _MIN_TASK_BYTES
    return (
        (add_salt(transitions, "node", hot, distinct=True) if hot else transitions)
        .repartition(
            min(num_partitions, shuffle_partitions(weights.sparkSession)), *join_keys
        )
        .sortWithinPartitions(*join_keys)
    )


def _simple_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated, undirected edges without self-loops."""
    undirected = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct(), "edges")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` with the lowest hash among itself and its neighbours."""

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = array(
        *(named_struct(node=col(end), offer=min_node) for end in ("a", "b"))
    )
    leader = min_by("offer", hash_node("offer")).alias("leader")
    return materialize(
        edges.select(inline(candidates)).groupBy("node").agg(leader), "leaders"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    hot_nodes = find_hot_keys(edges, explode(array("a", "b")))
    joined = edges
    for endpoint in ("a", "b"):
        lookup = leaders.toDF(endpoint, f"{endpoint}_leader")
        joined = salted_join(joined, lookup, endpoint, hot=hot_nodes, distinct=True)
    return joined.select(col("a_leader").alias("a"), col("b_leader").alias("b"))
