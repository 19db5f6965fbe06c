"""The sequential pass of settlement, which each task runs over its sorted requests.

This module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

CENTS = pa.decimal128(38, 0)
STEP_COLUMNS = ["account_id", "lane", "change", "needed", "receiver"]
USED_UP = ["lane", "needed"]


def apply_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle requests sorted by ``lane`` and ``id``, one Arrow batch at a time.

    Amounts are in cents. ``change`` is the requested balance change; 0 means the request cannot
    complete. A debit completes if the account's running net change is at least ``needed``, and
    then credits ``receiver``, if there is one. Each output row gains ``completed`` and ``moved``,
    the account's running net change after the request. State is held for one ``lane`` at a time.
    """
    current_lane, net_by_account = None, {}
    for batch in batches:
        completed_flags, running_totals = [], []
        columns = (_to_python_ints(batch[name]) for name in STEP_COLUMNS)
        for account, lane, change, min_net_change, receiver in zip(*columns):
            if lane != current_lane:
                current_lane, net_by_account = lane, {}
            net_change = net_by_account.get(account, 0)
            can_complete = change > 0 or (change < 0 and net_change >= min_net_change)
            if can_complete:
                net_by_account[account] = net_change + change
                if receiver is not None:
                    net_by_account[receiver] = net_by_account.get(receiver, 0) - change
                net_change = net_by_account[account]
            completed_flags.append(can_complete)
            running_totals.append(net_change)
        yield (
            batch.drop_columns(USED_UP)
            .append_column("completed", pa.array(completed_flags, pa.bool_()))
            .append_column("moved", _to_cents_array(running_totals))
        )


def _to_python_ints(values: pa.Array) -> list[int | None]:
    """Convert an Arrow array to Python integers, using NumPy unless a value overflows int64."""
    try:
        int64_values = values.cast(pa.int64())
    except pa.ArrowInvalid:
        return [None if value is None else int(value) for value in values.to_pylist()]
    integers = int64_values.fill_null(0).to_numpy().astype(object)
    integers[int64_values.is_null().to_numpy(zero_copy_only=False)] = None
    return integers.tolist()


def _to_cents_array(integers: list[int]) -> pa.Array:
    try:
        return pa.array(integers, pa.int64()).cast(CENTS)
    except OverflowError:
        return pa.array(integers, CENTS)
