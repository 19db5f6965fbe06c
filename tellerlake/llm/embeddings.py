"""Find near-duplicate vectors using spherical-cap filters, verifying every link.

Each distinct vector is list-decoded to all filters whose cap contains it. Vectors that share a
filter are first screened with 32-byte sketches to prune dissimilar pairs. Only the remaining
candidates are fetched and compared in double precision. A pair is counted only in its lowest shared
filter, so tasks emit link counts and a spanning forest instead of the pairs themselves.

Dense clusters are handled in three steps. Exact duplicates collapse into one weighted point. Points
within half the threshold angle of a common pivot form a clique: by the triangle inequality they are
all linked, so their links are counted without comparison, and they are compared only with other
points near the pivot. The rest of a large filter is split into blocks, and each pair of blocks
forms a tile of bounded size.

No link is below the threshold. A pair exactly at the threshold is found with probability
``recall``, and closer pairs with higher probability. Vectors that are null, empty or zero, or
contain a null or non-finite component, have no links. Vectors of different lengths are never linked
to each other. Duplicate rows count as ordinary copies, and a null id is never the minimum of its
group.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tellerlake.llm.rows import with_component_ids, with_component_groups
from tellerlake.llm.tasks.cap_filters import CapFilters
from tellerlake.llm.tasks.cosines import pair_cosines, verify_tiles
from tellerlake.llm.tasks.sign_sketches import SignSketches
from tellerlake.operators.frames import union_all
from tellerlake.operators.skew import PIECES, find_hot_keys, salted_join
from tellerlake.runtime import materialize

COSINE_THRESHOLD = 0.9
RECALL = 0.99
BLOCK_ROWS = 256

_MAX_SCREENING_ROWS = 512
_SKETCH_FALSE_NEGATIVE_SHARE = 0.1
_DENSE_FILTER_THRESHOLD = 16
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``vectors`` has ``vec_id`` and ``embedding``. ``n_links`` counts the other rows with a cosine
    similarity of at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and the row with that id is marked as kept.
    """
    digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    hashed_df = vectors.select("vec_id", "embedding", digest.alias("digest"))
    valid_df = hashed_df.filter(_is_finite_nonzero())
    points = materialize(
        valid_df.groupBy("digest")
        .agg(first("embedding").alias("embedding"), count("*").alias("copies"))
        .withColumn("point", monotonically_increasing_id()),
        "points",
    )
    postings = _build_candidate_postings(points, threshold, recall)
    candidates = materialize(points.join(postings, "point", "semi"), "candidates")
    angle = math.acos(threshold)
    cliques = _assign_cliques(postings, candidates, angle)
    labelled_postings = materialize(
        postings.join(cliques.drop("copies"), "point", "left"), "marked-postings"
    )
    verified_links = (
        _assign_tiles(
            _isolate_large_cliques(labelled_postings, candidates, angle, block_rows),
            candidates,
            block_rows,
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(verify_tiles, threshold=threshold),
            "point bigint, root bigint, links bigint",
        )
    )
    all_links = materialize(
        verified_links.unionByName(_clique_links(cliques)), "vector-links"
    )

    link_counts = all_links.groupBy("point").agg(F.sum("links").alias("links"))
    degrees = points.join(link_counts, "point", "left").selectExpr(
        "digest", "point", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    components = materialize(
        with_component_groups(degrees, "point", all_links.select("point", "root")),
        "degrees",
    )
    linked_df = salted_join(valid_df.select("vec_id", "digest"), components, "digest")
    invalid_df = hashed_df.filter(~_is_finite_nonzero())
    return union_all(
        [
            with_component_ids(
                linked_df.select("vec_id", "n_links", "group"), "vec_id"
            ),
            invalid_df.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id"),
        ]
    ).withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_finite_nonzero() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (is_finite & exists("embedding", lambda value: value != 0)).eqNullSafe(True)


def _build_candidate_postings(
    points: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return ``(filter, point)`` postings for candidate near-duplicates that share a filter.

    Filters too large to screen in a single task are passed through unchanged.
    """
    num_points, dimension = points.agg(count("*"), F.max(size("embedding"))).first()
    sketch_miss_rate = (1 - recall) * _SKETCH_FALSE_NEGATIVE_SHARE
    cap_filters = CapFilters.tuned(
        num_points, dimension or 0, threshold, recall + sketch_miss_rate
    )
    sketches = SignSketches.tuned(dimension or 0, threshold, sketch_miss_rate)
    decode_udf = arrow_udf(
        lambda embeddings: cap_filters.filters_of(embeddings), "array<bigint>"
    )
    sketch_udf = arrow_udf(lambda embeddings: sketches.of(embeddings), "binary")
    index_cols = {"filter": decode_udf("embedding"), "sketch": sketch_udf("embedding")}
    postings = materialize(
        points.withColumns(index_cols).select("point", *index_cols), "postings"
    )
    postings = postings.withColumn("filter", explode("filter"))

    hot_filters = find_hot_keys(postings, "filter", piece_rows=_MAX_SCREENING_ROWS)
    annotated = hot_filters.annotate(postings, "filter")
    unscreened = annotated.filter(col(PIECES) > 1).select("filter", "point")
    screened = (
        annotated.filter(col(PIECES) == 1)
        .drop(PIECES)
        .repartition("filter")
        .sortWithinPartitions("filter")
        .mapInArrow(sketches.split_filters, "filter bigint, point bigint")
    )
    return materialize(screened.distinct().union(unscreened), "shared-postings")


def _assign_cliques(postings: DataFrame, points: DataFrame, angle: float) -> DataFrame:
    """Return ``(point, clique, copies)`` for points near the pivot of their largest dense filter.

    The pivot is the filter's point with the lowest hash, so filters covering the same dense
    cluster usually choose the same one.
    """
    pivot = min_by("point", xxhash64("point")).alias("clique")
    filter_stats = postings.groupBy("filter").agg(count("*").alias("size"), pivot)
    candidates = (
        salted_join(
            postings,
            filter_stats.filter(f"size > {_DENSE_FILTER_THRESHOLD}"),
            "filter",
            distinct=True,
        )
        .groupBy("point")
        .agg(F.max(struct("size", "clique"))["clique"].alias("clique"))
    )
    members = _filter_by_pivot_similarity(
        candidates, "clique", points, math.cos(angle / 2) + _ROUNDING_MARGIN
    )
    return materialize(members.select("point", "clique", "copies"), "cliques")


def _filter_by_pivot_similarity(
    df: DataFrame, pivot_col: str, points: DataFrame, min_cosine: float
) -> DataFrame:
    """Keep rows whose ``point`` has a cosine similarity to its pivot of at least ``min_cosine``."""
    df = materialize(df, "pivot-trials")
    pivots = points.selectExpr(f"point AS {pivot_col}", "embedding AS direction")
    pivots = pivots.join(df.select(pivot_col).distinct(), pivot_col)
    pairs = salted_join(
        df.join(points, "point"), pivots, pivot_col, hot=find_hot_keys(df, pivot_col)
    )
    cosine_udf = arrow_udf(lambda a, b: pair_cosines(a, b), "double")
    return pairs.filter(cosine_udf("embedding", "direction") >= min_cosine)


def _isolate_large_cliques(
    postings: DataFrame, points: DataFrame, angle: float, size_threshold: int
) -> DataFrame:
    """Move each filter's largest clique to a separate filter if it exceeds ``size_threshold``.

    Non-members are copied to the new filter only if they are close enough to the pivot to match a
    member. This avoids fetching the clique's vectors to compare them with unrelated points.
    """
    large_cliques = (
        _largest_cliques(postings)
        .filter(col("members") > size_threshold)
        .select("filter", "main")
    )
    if large_cliques.isEmpty():
        return postings
    joined = salted_join(postings, large_cliques, "filter", "left", distinct=True)
    non_members = joined.filter("main IS NOT NULL AND NOT clique <=> main")
    neighbours = _filter_by_pivot_similarity(
        non_members, "main", points, math.cos(1.5 * angle) - _ROUNDING_MARGIN
    )
    new_filter = xxhash64("filter")
    filter_id = when(col("clique") == col("main"), new_filter).otherwise(col("filter"))
    dfs = joined.withColumn("filter", filter_id), neighbours.withColumn(
        "filter", new_filter
    )
    return materialize(
        union_all(df.select(*postings.columns) for df in dfs), "parted-postings"
    )


def _largest_cliques(postings: DataFrame) -> DataFrame:
    """Return each filter's ``points`` count, ``main`` clique (if any) and its ``members`` count."""
    size_and_clique = when(col("clique").isNotNull(), struct("count", "clique"))
    return (
        postings.groupBy("filter", "clique")
        .count()
        .groupBy("filter")
        .agg(F.sum("count").alias("points"), F.max(size_and_clique).alias("top"))
        .selectExpr(
            "filter",
            "points",
            "top.clique AS main",
            "coalesce(top.count, 0) AS members",
        )
    )


def _clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(F.sum("copies").alias("n"))
    members = salted_join(
        cliques, materialize(totals, "clique-sizes"), "clique", distinct=True
    )
    return members.selectExpr("point", "clique AS root", "n - copies AS links")


def _assign_tiles(postings: DataFrame, points: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per point and comparison ``tile``, with the point's ``earlier`` filters.

    ``side`` is 0 in a single-block tile, and -1 or 1 in a two-block tile.
    """
    assignments = sort_array(collect_list(struct("filter", "block", "partners")))
    block = col("seat.block")
    partner = col("partner")
    tile = xxhash64("seat.filter", least(block, partner), greatest(block, partner))
    return (
        _assign_blocks(postings, block_rows)
        .groupBy("point")
        .agg(first("clique").alias("clique"), assignments.alias("seats"))
        .join(points, "point")
        .select("*", posexplode("seats").alias("number", "seat"))
        .withColumn("partner", expr("explode(sequence(0, seat.partners - 1))"))
        .select(
            tile.alias("tile"),
            signum(block - partner).cast("int").alias("side"),
            "point",
            "clique",
            "copies",
            "embedding",
            F.slice("seats.filter", 1, col("number")).alias("earlier"),
        )
    )


def _assign_blocks(postings: DataFrame, block_rows: int) -> DataFrame:
    """Assign each posting a ``block``, to be paired with its filter's first ``partners`` blocks.

    A filter's largest clique occupies the last blocks, which are not paired with each other.
    Filters that contain only that clique are dropped.
    """
    layout = (
        _largest_cliques(postings)
        .filter("points > members")
        .selectExpr(
            "filter",
            "main",
            f"ceil(members / {block_rows}) AS main_blocks",
            f"ceil((points - members) / {block_rows}) AS other_blocks",
        )
    )
    return salted_join(postings, layout, "filter", distinct=True).selectExpr(
        "filter",
        "point",
        "clique",
        """IF(
            clique = main,
            other_blocks + pmod(hash(point), main_blocks),
            pmod(hash(point), other_blocks)
        ) AS block""",
        "IF(clique = main, other_blocks, other_blocks + main_blocks) AS partners",
    )
