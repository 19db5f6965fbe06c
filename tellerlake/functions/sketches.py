"""Fixed-size, mergeable sketches, sized for the accuracy the dashboards need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
)

_KLL_K = 4_096
_HLL_LG_K = 14
_FREQUENT_ITEMS_TRACKED = 4_000
_MERGE_GROUPS = 256


def merge_salt() -> Column:
    """Return a salt to add to the grouping key, so no single task has to merge every sketch."""
    return spark_partition_id() % _MERGE_GROUPS


def quantile_sketch(values: Column | str) -> Column:
    """Build a KLL sketch of integer values with a rank error under 0.1%.

    Unlike ``percentile_approx``, it preserves 64-bit integers exactly, so every estimate is a value
    from the input.
    """
    return kll_sketch_agg_bigint(values, _KLL_K)


def merged_quantile(sketch_col: str, quantile: float) -> Column:
    """Merge a group's KLL sketches and estimate a quantile. Return null if all are empty."""
    merged = kll_merge_agg_bigint(sketch_col, _KLL_K)
    estimate = kll_sketch_get_quantile_bigint(merged, lit(quantile))
    return when(kll_sketch_get_n_bigint(merged) > 0, estimate)


def distinct_sketch(values: Column | str) -> Column:
    """Build a HyperLogLog sketch with a standard error of about 0.8%."""
    return hll_sketch_agg(values, _HLL_LG_K)


def frequency_sketch(values: str) -> Column:
    """Build a frequent-items sketch with a count error under 0.1% of the row count."""
    return expr(f"approx_top_k_accumulate({values}, {_FREQUENT_ITEMS_TRACKED})")


def top_k_items(sketch_col: str, k: int) -> Column:
    """Merge a group's frequency sketches and return up to k top ``(item, count)`` pairs."""
    merged = f"approx_top_k_combine({sketch_col}, {_FREQUENT_ITEMS_TRACKED})"
    return expr(f"approx_top_k_estimate({merged}, {k})")
