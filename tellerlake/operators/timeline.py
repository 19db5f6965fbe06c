"""Skew-tolerant running sums, lag/lead and as-of joins over each key's rows.

A window partitioned by account sorts all of an account's rows in one task, which is infeasible
for a clearing account. A ``Timeline`` splits each hot key into consecutive range buckets (pieces),
evaluates the window within each bucket, and combines the result with aggregates of the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from tellerlake.functions.basics import Sql, as_column, let
from tellerlake.operators.frames import named_struct, union_all
from tellerlake.operators.skew import MAX_PIECES, SAMPLE_SEED, SIZE, estimate_key_sizes
from tellerlake.runtime import rows_per_task

PIECE = "_piece"
_SAMPLES_PER_PIECE = 20
_PIECES_PER_TASK = 16


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be computed per bucket."""

    within_piece: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    across_pieces: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _cumulative_window(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def running_sum(value: Column | str) -> Scan:
    """Sum a non-null value over the key's rows up to and including the current row."""
    return Scan(
        within_piece=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summarize=lambda order: F.sum(value),
        across_pieces=lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local_sum, prefix_sum: local_sum + coalesce(prefix_sum, lit(0)),
    )


def lag(value: Column | str) -> Scan:
    """Get a non-null value from the key's previous row, or null for the first row."""
    return Scan(
        within_piece=lambda window: F.lag(value).over(window),
        summarize=lambda order: max_by(value, order),
        across_pieces=lambda summary, window: F.lag(summary).over(window),
    )


def lead(value: Column | str) -> Scan:
    """Get a non-null value from the key's next row, or null for the last row."""
    return Scan(
        within_piece=lambda window: F.lead(value).over(window),
        summarize=lambda order: min_by(value, order),
        across_pieces=lambda summary, window: F.lead(summary).over(window),
    )


def forward_fill(value: Column | str) -> Scan:
    """Get the key's most recent non-null value up to and including the current row."""
    return Scan(
        within_piece=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summarize=lambda order: max_by(
            value, when(as_column(value).isNotNull(), order)
        ),
        across_pieces=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


@dataclass(frozen=True)
class Timeline:
    """An ordering of rows by ``position`` within each ``key``. Both are non-null integer columns.

    ``cuts`` maps each hot key to the ascending upper boundaries of its buckets. The boundaries
    never affect results; well-chosen ones produce buckets of equal size.
    """

    key: str
    position: str
    cuts: dict[int, list[int]]

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, position: str, piece_rows: int | None = None
    ) -> Timeline:
        """Choose bucket boundaries from a sample whose size is bounded by the bucket count."""
        counts = _count_pieces_by_key(df.select(key).dropna(), piece_rows)
        if not counts:
            return cls(key, position, {})
        hot_rows = df.select(key, position).filter(col(key).isin(list(counts)))
        fraction = min(
            1.0, _SAMPLES_PER_PIECE * sum(counts.values()) / hot_rows.count()
        )
        samples = (
            hot_rows.sample(fraction, seed=SAMPLE_SEED)
            .groupBy(key)
            .agg(sort_array(collect_list(position)))
            .collect()
        )
        boundaries = {
            hot_key: [
                sample[len(sample) * i // counts[hot_key]]
                for i in range(1, counts[hot_key])
            ]
            for hot_key, sample in samples
            if sample
        }
        return cls(key, position, boundaries)

    def piece(self) -> Column:
        """Return each row's zero-based bucket index."""
        return self._for_hot_keys(self._cuts_where("<"))

    def without_hot_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate the rows of hot keys, since no boundary can separate exact duplicates.

        Use this for scans that duplicates do not affect. Other keys are skipped to avoid a shuffle.
        """
        if not self.cuts:
            return df
        return df.filter(~self._is_hot()).union(df.filter(self._is_hot()).distinct())

    def annotate(
        self, df: DataFrame, then_by: Sequence[str] = (), **scans: Scan
    ) -> DataFrame:
        """Add one column per scan. ``then_by`` breaks ties between rows with the same position.

        An existing ``PIECE`` column, computed with ``piece()``, is reused and kept, which lets
        consecutive calls share one shuffle.
        """
        bucketed = df if PIECE in df.columns else df.withColumn(PIECE, self.piece())
        return self._scan(bucketed, bucketed, then_by, scans).select(
            *df.columns, *scans
        )

    def as_of(self, events: DataFrame, versions: DataFrame, value: str) -> DataFrame:
        """Join each event to the ``value`` of its key's last version at or before its position."""
        # A position shared by many events appears as a repeated boundary. All buckets between
        # those boundaries have the same latest version, so the events can be spread across them.
        num_tied_buckets = f"{self._cuts_where('<=')} - first_piece + 1"
        event_bucket = let(
            first_piece=self._cuts_where("<"),
            result=f"""first_piece + IF(
                get(own_cuts, first_piece) = {self.position},
                pmod(hash({", ".join(events.columns)}), {num_tied_buckets}),
                0
            )""",
        )
        event_rows = events.withColumns(
            {PIECE: self._for_hot_keys(event_bucket), "_is_event": lit(True)}
        )
        history = self.without_hot_copies(
            versions.select(self.key, self.position, value)
        )
        history = history.withColumns({PIECE: self.piece(), "_is_event": lit(False)})
        agg_df = union_all([history, self._all_pieces(events.sparkSession)])
        filled = self._scan(
            union_all([event_rows, history]),
            agg_df,
            ["_is_event"],
            {"_found": forward_fill(value)},
        )
        return filled.filter("_is_event").select(
            *events.columns, col("_found").alias(value)
        )

    def _scan(
        self,
        df: DataFrame,
        agg_df: DataFrame,
        then_by: Sequence[str],
        scans: dict[str, Scan],
    ) -> DataFrame:
        """Run scans within each bucket of ``df``, aggregating ``agg_df`` for cross-bucket state."""
        order_cols = [self.position, *then_by]
        partition_cols = [self.key, PIECE] if self.cuts else [self.key]
        bucket_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        df = df.withColumns(
            {n: scan.within_piece(bucket_window) for n, scan in scans.items()}
        )
        if not self.cuts:
            return df

        key_window = Window.partitionBy(self.key).orderBy(PIECE)
        carry_cols = {
            n: scan.across_pieces(col(n), key_window) for n, scan in scans.items()
        }
        # One row per hot key bucket: about the size of ``cuts``, so it is safe to broadcast.
        carry_df = (
            agg_df.filter(self._is_hot())
            .groupBy(*partition_cols)
            .agg(
                *(
                    scan.summarize(struct(*order_cols)).alias(n)
                    for n, scan in scans.items()
                )
            )
            .select(*partition_cols, named_struct(**carry_cols).alias("_carried"))
        )
        return df.join(broadcast(carry_df), partition_cols, "left").withColumns(
            {n: scan.combine(col(n), col("_carried")[n]) for n, scan in scans.items()}
        )

    def _all_pieces(self, spark: SparkSession) -> DataFrame:
        one_row = spark.range(1, numPartitions=1)
        boundaries = one_row.selectExpr(
            f"explode({self._cuts_by_key()}) AS ({self.key}, cuts)"
        )
        return boundaries.selectExpr(
            self.key, f"explode(sequence(0, size(cuts))) AS {PIECE}"
        )

    def _cuts_by_key(self) -> Sql:
        """Build a constant map of the boundaries. As JSON it takes two literals, not thousands."""
        keys = f"from_json('{list(self.cuts)}', 'array<bigint>')"
        boundaries = f"from_json('{list(self.cuts.values())}', 'array<array<bigint>>')"
        return f"map_from_arrays({keys}, {boundaries})"

    def _is_hot(self) -> Column:
        return col(self.key).isin(list(self.cuts))

    def _for_hot_keys(self, expr: Sql) -> Column:
        """Evaluate ``expr`` with ``own_cuts`` bound to a hot key's boundaries; 0 for other keys."""
        if not self.cuts:
            return lit(0)
        boundaries = f"try_element_at({self._cuts_by_key()}, {self.key})"
        return when(
            self._is_hot(), F.expr(let(own_cuts=boundaries, result=expr))
        ).otherwise(0)

    def _cuts_where(self, operator: str) -> Sql:
        """Count the ``own_cuts`` that satisfy ``boundary <operator> position`` by binary search."""
        depth = max(map(len, self.cuts.values()), default=0).bit_length()
        steps = ", ".join(str(2**power) for power in reversed(range(depth)))
        matches = f"get(own_cuts, known + step - 1) {operator} {self.position}"
        return f"aggregate(array({steps}), 0, (known, step) -> IF({matches}, known + step, known))"


def _count_pieces_by_key(keys: DataFrame, piece_rows: int | None) -> dict[int, int]:
    """Return the bucket count for each hot key that is larger than one bucket.

    Buckets grow as needed to cap their total near ``MAX_PIECES``, which also bounds the key count.
    """
    threshold = piece_rows or rows_per_task(keys.sparkSession)
    sizes = estimate_key_sizes(keys, threshold)
    (hot_row_count,) = sizes.agg(F.sum(SIZE)).first()
    if hot_row_count is None:
        return {}
    bucket_size = max(
        piece_rows or threshold / _PIECES_PER_TASK, hot_row_count / MAX_PIECES
    )
    oversized_keys = sizes.filter(col(SIZE) > bucket_size).collect()
    return {key: math.ceil(size / bucket_size) for key, size in oversized_keys}
