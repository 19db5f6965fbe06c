"""Detect hot keys, which have too many rows for one task, and salt joins on them.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle. A lookup table that was just deduplicated or aggregated by its key does not, and that
applies to nearly every lookup here, so hot keys are salted explicitly.

The choice of hot keys affects only how work is distributed, never the results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
)

from tellerlake.operators.frames import Columns, as_list
from tellerlake.runtime import materialize, rows_per_task, shuffle_partitions

SALT = "_salt"
PIECES = "_pieces"
SIZE = "_size"
SAMPLE_SEED = 7

# More salt buckets per key than cluster cores would replicate lookup rows for no benefit.
MAX_PIECES = 20_000
MAX_BROADCAST_KEYS = 500_000

_SAMPLES_AT_LIMIT = 100
_PIECES_PER_TASK = 16
_UNSTABLE_TYPES = r"\b(double|float|map|variant)\b"


@dataclass(frozen=True)
class HotKeys:
    """An unbounded set of hot keys, possibly including null, with a salt bucket count for each.

    ``table`` has the key columns in order, followed by ``PIECES``; ``count`` is its row count.
    ``multiply`` marks keys that are hot because of join fan-out, regardless of input size.
    """

    table: DataFrame | None = None
    count: int = 0
    multiply: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> HotKeys:
        """Build from a DataFrame with one row per key: the key columns, then the bucket count."""
        if df.isEmpty():
            return cls()
        key_cols = [f"_key{i}" for i in range(len(df.columns) - 1)]
        bounded = least(PIECES, lit(MAX_PIECES)).cast("int")
        table = materialize(
            df.toDF(*key_cols, PIECES).withColumn(PIECES, bounded), "hot-keys"
        )
        return cls(table, table.count())

    def __bool__(self) -> bool:
        return self.count > 0

    def __add__(self, other: HotKeys) -> HotKeys:
        """Return the hot keys for the union of two tables, summing their bucket counts."""
        if not (self and other):
            return self or other
        combined = self.table.union(other.table)
        return HotKeys.of(combined.groupBy(*combined.columns[:-1]).sum(PIECES))

    def among(self, rows: DataFrame, on: Columns) -> HotKeys:
        """Return the non-null hot keys that occur in ``rows``."""
        present = self.annotate(rows.select(*as_list(on)), on).filter(col(PIECES) > 1)
        return replace(HotKeys.of(present.dropna().distinct()), multiply=self.multiply)

    def annotate(self, rows: DataFrame, on: Columns) -> DataFrame:
        """Add a ``PIECES`` column with each key's bucket count, which is 1 unless it is hot."""
        if not self:
            return rows.withColumn(PIECES, lit(1))
        # A key table too large to broadcast is read from storage, so AQE can split the join.
        table = (
            broadcast(self.table) if self.count <= MAX_BROADCAST_KEYS else self.table
        )
        keys = table.columns[:-1]
        conditions = [
            col(a).eqNullSafe(col(b)) for a, b in zip(as_list(on), keys, strict=True)
        ]
        return rows.join(table, conditions, "left").drop(*keys).fillna(1, [PIECES])


def estimate_key_sizes(keys: DataFrame, threshold: int) -> DataFrame:
    """Return the keys whose estimated row count, ``SIZE``, exceeds ``threshold``."""
    fraction = min(1.0, _SAMPLES_AT_LIMIT / threshold)
    return (
        keys.sample(fraction, seed=SAMPLE_SEED)
        .groupBy(*keys.columns)
        .agg((F.count("*") / fraction).alias(SIZE))
        .filter(col(SIZE) > threshold)
    )


def find_hot_keys(
    rows: DataFrame, *key: Column | str, piece_rows: int | None = None
) -> HotKeys:
    """Find all keys with too many rows for one task, in one sampled pass over the key columns.

    Salt buckets are hash-partitioned, so by default they are much smaller than a task to balance
    the load. If given, ``piece_rows`` sets both the hot key threshold and the bucket size.
    """
    threshold = piece_rows or rows_per_task(rows.sparkSession)
    keys = rows.select(*key).toDF(*(f"part{i}" for i in range(len(key))))
    num_buckets = ceil(col(SIZE) / (piece_rows or threshold / _PIECES_PER_TASK))
    return HotKeys.of(estimate_key_sizes(keys, threshold).withColumn(SIZE, num_buckets))


def find_join_fanout_keys(
    facts: DataFrame, lookup_sizes: DataFrame, key: str
) -> HotKeys:
    """Find the keys for which a many-to-many join produces too many rows for one task.

    ``lookup_sizes`` has each key followed by its lookup row count. Even small inputs can fan out:
    two thousand rows on each side produce four million.
    """
    sizes = facts.groupBy(key).count().join(lookup_sizes.toDF(key, SIZE), key)
    num_tasks = ceil(col("count") / rows_per_task(facts.sparkSession) * col(SIZE))
    bucket_counts = sizes.select(key, least(num_tasks, "count").alias(PIECES))
    return replace(HotKeys.of(bucket_counts.filter(col(PIECES) > 1)), multiply=True)


def add_salt(
    facts: DataFrame, on: Columns, hot: HotKeys, distinct: bool = False
) -> DataFrame:
    """Add a ``SALT`` column with each row's salt bucket, which is 0 unless its key is hot.

    The salt is a hash of the row, so a retried task sends each row to the same partition.
    Floating-point columns are excluded from the hash because their sums can differ on retry.
    Unless the rows are known to be ``distinct``, the partition ID is hashed too. This distributes
    even exact duplicates, but prevents Spark from pushing later filters below this step.
    """
    hash_cols = [
        name for name, dtype in facts.dtypes if not re.search(_UNSTABLE_TYPES, dtype)
    ]
    row_hash = (
        F.hash(*hash_cols) if distinct else F.hash(*hash_cols, spark_partition_id())
    )
    salted = hot.annotate(facts.withColumn(SALT, row_hash), on)
    return salted.withColumn(SALT, pmod(SALT, PIECES)).drop(PIECES)


def copies(lookup: DataFrame, on: Columns, hot: HotKeys) -> DataFrame:
    """Replicate each lookup row once per salt bucket, adding ``PIECES`` and ``SALT``."""
    return hot.annotate(lookup, on).withColumn(
        SALT, expr(f"explode(sequence(0, {PIECES} - 1))")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Columns,
    how: str = "inner",
    hot: HotKeys | None = None,
    distinct: bool = False,
    matched: bool = False,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)`` for facts that may be skewed on the full join key.

    The fact rows of a hot key are salted, and its lookup rows are replicated to each salt bucket.
    ``how`` is inner, left, right, semi or anti. Pass ``hot`` if a cheaper DataFrame than ``facts``
    has the same skew, such as the stored table that they are derived from. See ``add_salt`` for
    ``distinct``. Pass ``matched`` if every hot key is known to occur in ``facts`` and none is null.
    """
    on = as_list(on)
    if how not in ("inner", "left", "right", "semi", "anti"):
        raise ValueError(f"Cannot salt a {how} join")
    if hot is None:
        hot = find_hot_keys(facts, *on)
    if hot and how == "right" and not matched:
        # A replicated lookup row may match in one bucket but not in another, so salt only the keys
        # that are known to match and drop their unmatched replicas after the join.
        hot = hot.among(facts, on)
    if not hot:
        return facts.join(lookup, on, how)
    salted = add_salt(facts, on, hot, distinct).withColumn("_is_fact", lit(True))
    replicas = copies(lookup, on, hot)
    if hot.multiply:
        # AQE considers only input bytes and would coalesce the buckets back into one task.
        num_partitions = shuffle_partitions(facts.sparkSession)
        salted, replicas = (
            df.repartition(num_partitions, *on, SALT) for df in (salted, replicas)
        )
    joined = salted.join(replicas, [*on, SALT], how)
    if how == "right":
        joined = joined.filter(col("_is_fact") | (col(PIECES) == 1))
    return joined.drop(SALT, PIECES, "_is_fact")


def grouped_join(
    facts: DataFrame,
    keys: Sequence[str],
    totals: Sequence[Column],
    lookup: DataFrame,
    on: str,
    how: str,
    hot: HotKeys,
) -> DataFrame:
    """Compute ``facts.groupBy(keys).agg(totals).join(lookup, on, how)``, shuffling the facts once.

    Intended for small groups, where partial aggregation would barely reduce the shuffle. ``on`` is
    one of ``keys``. ``how`` is inner, or right if every hot key is known to occur in ``facts``.
    """
    join_keys = [on]
    args = [shuffle_partitions(facts.sparkSession)] if hot and hot.multiply else []
    if hot:
        join_keys = [on, SALT]
        lookup = copies(lookup, on, hot)
        facts = hot.annotate(facts, on).withColumn(SALT, pmod(F.hash(*keys), PIECES))
    grouped = facts.repartition(*args, *join_keys).groupBy(*keys, *join_keys[1:])
    joined = grouped.agg(lit(True).alias("_is_fact"), *totals).join(
        lookup, join_keys, how
    )
    if hot and how == "right":
        joined = joined.filter(col("_is_fact") | (col(PIECES) == 1))
    return joined.drop(SALT, PIECES, "_is_fact")
