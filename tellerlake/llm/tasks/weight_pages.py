"""A weight table (entries by states), sharded into pages so that no task loads all of it.

Entries are shuffled by page. Each row holds a ``page`` id, offsets within that page (``places``)
and the serialized ``weights`` at those offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from tellerlake.llm.tasks.arrays import (
    as_binaries,
    as_lists,
    flat_bytes,
    list_lengths,
    run_starts,
)

PAGE_ENTRIES = 2**14
SCHEMA = "page bigint, places array<smallint>, weights binary"


def to_pages(entry_ids: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """Return one row for each run of entries that belong to the same page."""
    page_ids, offsets = np.divmod(entry_ids, PAGE_ENTRIES)
    starts = run_starts(page_ids)
    lengths = np.diff(starts, append=len(page_ids))
    flat_weights = np.ascontiguousarray(weights, np.float32).ravel()
    columns = {
        "page": page_ids[starts],
        "places": as_lists(offsets.astype(np.int16), lengths),
        "weights": as_binaries(flat_weights, lengths * weights.shape[1]),
    }
    return pa.record_batch(columns)


def decode_entries(batch: pa.RecordBatch) -> np.ndarray:
    page_starts = np.repeat(
        batch["page"].to_numpy() * PAGE_ENTRIES, list_lengths(batch["places"])
    )
    return page_starts + batch["places"].flatten().to_numpy()


def decode_weights(batch: pa.RecordBatch, states: int) -> np.ndarray:
    return flat_bytes(batch["weights"])[0].view(np.float32).reshape(-1, states)


def add_up(batches: Iterable[pa.RecordBatch], states: int) -> Iterator[pa.RecordBatch]:
    """Sum ``factor * weights`` per page and add per-state ``totals``. Input must be sorted by page."""
    for page_id, rows in _group_by_page(batches):
        sums = np.zeros((PAGE_ENTRIES, states))
        for row in rows:
            factor = row["factor"][0].as_py()
            sums[row["places"].flatten().to_numpy()] += factor * decode_weights(
                row, states
            )
        offsets = np.flatnonzero(sums.any(axis=1))
        summed_page = to_pages(page_id * PAGE_ENTRIES + offsets, sums[offsets])
        totals = decode_weights(summed_page, states).sum(axis=0, dtype=np.float64)
        yield summed_page.append_column("totals", pa.array([totals]))


def fill_in(batches: Iterable[pa.RecordBatch], states: int) -> Iterator[pa.RecordBatch]:
    """Look up each row's weights. Input must be sorted by page, with each page's weight row first."""
    for _, rows in _group_by_page(batches):
        page_row = next(rows)
        weights = np.zeros((PAGE_ENTRIES, states), np.float32)
        weights[page_row["places"].flatten().to_numpy()] = decode_weights(
            page_row, states
        )
        for row in rows:
            row_weights = pa.array(
                [weights[row["places"].flatten().to_numpy()].tobytes()]
            )
            yield row.set_column(
                row.schema.get_field_index("weights"), "weights", row_weights
            )


def _group_by_page(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    return groupby(rows, lambda row: row["page"][0].as_py())
