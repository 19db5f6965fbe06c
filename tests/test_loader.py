"""Tests for the incremental load, using real Parquet files. The corrupt files are synthetic."""

import hashlib
import math
import os
import re
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tellerlake.flows.runs import load_and_roll_forward
from tellerlake.plans.ledger import history, postings
from tellerlake.plans.loading import loader
from tellerlake.plans.loading.loader import (
    QUARANTINED_ROWS,
    REFUSED_FILES,
    OnFault,
    load,
)
from tellerlake.plans.loading.warehouse import LEDGER, Warehouse
from tellerlake.sources.landing import CatalogedLanding, open_landing
from tests.support import (
    make_account_row,
    create_arrow_table,
    at,
    make_customer_row,
    stopping_before_commit,
    make_transaction_row,
    collect_sorted_rows,
)


class Site:
    """A test landing zone and warehouse, reopened for each run to mimic a scheduled job."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir

    def put(
        self, key: str, content: list[dict] | bytes, modified: int = 0, **write_options
    ) -> Path:
        path = self.folder / "landing zone" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, bytes):
            path.write_bytes(content)
        else:
            pq.write_table(pa.Table.from_pylist(content), path, **write_options)
        os.utime(path, (modified, modified))
        return path

    def load(self, error_policy=OnFault.SET_FILE_ASIDE):
        return load(self.landing, self.warehouse, error_policy)

    @property
    def landing(self):
        return open_landing(self.spark, str(self.folder / "landing zone"))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder / "warehouse")

    def rows(self, table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.warehouse.table(table).select(*columns))


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, tmp_path)


def test_load_reports_expected_outcome_per_file(site):
    files = {
        "Customers/date=2024-01-01/a.PARQUET": (
            [make_customer_row(1, note="extra")],
            "loaded",
        ),
        "customers/x/y/z/deep.parquet": ([make_customer_row(2)], "loaded"),
        "customers/notes.txt": (b"notes", "ignored"),
        "loans/a.parquet": ([make_customer_row(3)], "ignored"),
        "accounts/no-bytes.parquet": (b"", "empty"),
        "accounts/no-rows.parquet": ([], "empty"),
        "accounts/garbage.parquet": (b"this is not Parquet", "unreadable"),
        "accounts/narrow.parquet": ([{"id": 1}], "missing_columns"),
        "accounts/bad.parquet": (
            [make_account_row(1), make_account_row(2, currency="US")],
            "bad_rows",
        ),
    }
    for key, (content, _) in files.items():
        site.put(key, content)
    report = site.load()

    outcomes = {key: outcome for key, (_, outcome) in files.items()}
    assert (
        dict(collect_sorted_rows(report.files.select("object_key", "outcome")))
        == outcomes
    )
    assert (report.summary()["processed"], report.summary()["refused"]) == (2, 5)
    assert dict(site.rows(REFUSED_FILES, "object_key", "reason")) == {
        key: outcome for key, outcome in outcomes.items() if key.startswith("accounts")
    }
    assert site.rows("customers", "id") == [(1,), (2,)]
    assert site.rows("accounts", "id") == []
    assert {outcomes[key] for (key,) in site.rows(LEDGER, "object_key")} == {"loaded"}


def test_partially_corrupt_file_is_rejected_without_blocking_other_files(site):
    site.put("customers/sound.parquet", [make_customer_row(1)])
    site.put(
        "customers/damaged.parquet",
        [make_customer_row(2), make_customer_row(3)],
        row_group_size=1,
    )
    path = next(site.folder.rglob("damaged.parquet"))
    with path.open("r+b") as file:
        file.seek(pq.read_metadata(path).row_group(1).column(0).data_page_offset)
        file.write(b"\xff" * 20)
    assert site.load(OnFault.SET_ROWS_ASIDE).states == {"loaded": 1, "unreadable": 1}
    assert site.rows("customers", "id") == [(1,)]


def test_load_normalizes_column_types_across_files(site):
    type_variants = [
        {"related_account_id": math.nan, "amount": 2.675},
        {
            "related_account_id": float(2**62),
            "amount": "2.675",
            "created_at": 1704067200 * 10**9,
        },
        {"related_account_id": 7, "amount": Decimal("2.68"), "created_at": at()},
        {
            "related_account_id": None,
            "amount": 2.68,
            "created_at": datetime(2024, 1, 1),
        },
    ]
    for file_index, overrides in enumerate(type_variants):
        site.put(
            f"transactions/{file_index}.parquet",
            [make_transaction_row(file_index, **overrides)],
        )
    site.load()
    assert site.rows(
        "transactions", "id", "related_account_id", "amount", "created_at"
    ) == [
        (id, related_id, Decimal("2.68"), at())
        for id, related_id in enumerate([None, 2**62, 7, None])
    ]


def test_rerun_loads_only_new_and_rewritten_files(site):
    site.put("customers/a.parquet", [make_customer_row(1)])
    site.put("customers/b.parquet", [make_customer_row(2)])
    started_at = datetime.now(UTC)
    site.load()
    assert site.load().states == {"skipped": 2}

    site.put("customers/b.parquet", [make_customer_row(2), make_customer_row(3)])
    assert site.load().states == {"skipped": 1, "loaded": 1}
    compaction_counts = site.warehouse.store.compact()
    assert {table: count for table, count in compaction_counts.items() if count} == {
        "customers": 2,
        LEDGER: 2,
    }
    assert site.rows("customers", "id") == [(1,), (2,), (2,), (3,)]
    assert [
        loaded_at >= started_at for (loaded_at,) in site.rows(LEDGER, "loaded_at")
    ] == [True] * 3


def test_etag_depends_only_on_file_content(site):
    loaded_path = site.put("customers/known.parquet", [make_customer_row(1)])
    ledger_entry = (
        "customers/known.parquet",
        hashlib.md5(loaded_path.read_bytes()).hexdigest(),
        at(),
    )
    pq.write_table(
        create_arrow_table(LEDGER, [ledger_entry]), site.folder / "ledger.parquet"
    )
    site.warehouse.adopt(loaded_objects=str(site.folder / "ledger.parquet"))
    site.put("customers/touched.parquet", [make_customer_row(2)])
    original_size = (
        site.put("customers/rewritten.parquet", [make_customer_row(3)]).stat().st_size
    )
    assert site.load().states == {"skipped": 1, "loaded": 2}

    site.put("customers/touched.parquet", [make_customer_row(2)], modified=99)
    assert (
        site.put("customers/rewritten.parquet", [make_customer_row(4)]).stat().st_size
        == original_size
    )
    assert site.load().states == {"skipped": 2, "loaded": 1}
    assert site.rows("customers", "id") == [(2,), (3,), (4,)]


def test_failure_between_append_and_ledger_write_does_not_duplicate_rows(site):
    site.put("accounts/a.parquet", [make_account_row(1)])
    with mock.patch.object(loader, "record_files", side_effect=OSError), pytest.raises(
        OSError
    ):
        site.load()
    assert site.rows("accounts", "id") == []
    site.load()
    assert site.rows("accounts", "id") == [(1,)]


def test_strict_load_resumes_after_invalid_file_is_fixed(site):
    site.put("accounts/1.parquet", [make_account_row(1)])
    site.put("accounts/2.parquet", [make_account_row(-2)])
    site.put("customers/1.parquet", [make_customer_row(1)])
    report = site.load(OnFault.STOP)
    assert report.failure == ("accounts/2.parquet", "bad_rows")
    assert report.states == {"loaded": 1, "failed": 1, "blocked": 1}
    assert site.rows(LEDGER, "object_key") == [("accounts/1.parquet",)]

    site.put("accounts/2.parquet", [make_account_row(2)])
    report = site.load(OnFault.STOP)
    assert (report.failure, report.states) == (None, {"skipped": 1, "loaded": 2})
    assert site.rows(REFUSED_FILES, "object_key") == []


def test_invalid_rows_are_quarantined_without_rejecting_file(site):
    rows = [
        make_transaction_row(id, amount=amount)
        for id, amount in enumerate([1, 2, 3, 0.005, 4])
    ]
    site.put("transactions/a.parquet", rows, row_group_size=2)
    site.load(OnFault.SET_ROWS_ASIDE)
    assert site.rows("transactions", "id", "row_no") == [(0, 0), (1, 1), (2, 2), (4, 4)]
    assert site.rows(QUARANTINED_ROWS, "row_no", "landed_values.amount", "faults") == [
        (3, "0.005", [{"column_name": "amount", "reason": "range"}])
    ]


def test_latest_file_takes_precedence_without_lsn(site):
    site.put(
        "accounts/date=2024-01-02/a.parquet",
        [make_account_row(1, balance=b) for b in (5, 3)],
    )
    site.put("accounts/date=2024-01-01/a.parquet", [make_account_row(1, balance=9)] * 3)
    site.load()
    assert collect_sorted_rows(
        site.warehouse.bank().current_accounts.select("balance")
    ) == [(3,)]


def test_reports_without_lsn_return_correct_results_or_raise(site):
    site.put(
        "accounts/b.parquet",
        [make_account_row(1, balance=b) for b in (10, 10, 15)],
        modified=1,
    )
    site.put("accounts/a.parquet", [make_account_row(1, balance=12)], modified=2)
    site.put(
        "customers/a.parquet", [make_customer_row(1, last_name=name) for name in "ZA"]
    )
    site.put("transactions/a.parquet", [make_transaction_row(1)])
    site.load()
    bank = site.warehouse.bank()

    history_df = history.build_account_history(bank.accounts).select(
        "version_no", "balance", "is_current"
    )
    assert collect_sorted_rows(history_df) == [
        (1, 10, False),
        (2, 15, False),
        (3, 12, True),
    ]
    assert collect_sorted_rows(history.detect_customer_changes(bank.customers)) == [
        (1, None, "last_name", "Z", "A")
    ]
    reports_requiring_lsn = (
        postings.statements,
        postings.reconciliation,
        postings.running_balances,
    )
    for report in (*reports_requiring_lsn, history.transactions_as_of):
        with pytest.raises(Exception, match="files without the column lsn"):
            report(bank).collect()


def test_source_file_lsns_are_preserved(site):
    site.put(
        "accounts/a.parquet",
        [make_account_row(1, balance=15, lsn=8), make_account_row(1, lsn=7)],
    )
    site.put("transactions/a.parquet", [make_transaction_row(1, lsn=9.0)])
    site.load()
    assert collect_sorted_rows(postings.statements(site.warehouse.bank())) == [
        (1, 202401, 1, 10, 5, 0, 15)
    ]


def test_balance_roll_forward_for_latest_load_is_idempotent_on_retry(site):
    def roll_forward():
        return collect_sorted_rows(load_and_roll_forward(site.landing, site.warehouse))

    site.put("accounts/1.parquet", [make_account_row(1, balance=10)])
    site.put("transactions/1.parquet", [make_transaction_row(1, amount=5)])
    site.load()
    balances = [(1, 9), (2, 0), (2, 4)]
    site.put(
        "accounts/2.parquet",
        [make_account_row(id, balance=balance) for id, balance in balances],
    )
    transfer = make_transaction_row(
        2, txn_type="TRANSFER", amount=3, related_account_id=2
    )
    site.put(
        "transactions/2.parquet",
        [make_transaction_row(1, amount=7), transfer, transfer],
    )
    with stopping_before_commit():
        roll_forward()
    assert (
        roll_forward()
        == roll_forward()
        == [(1, False, 10, 9, -1, 0), (2, True, 0, 4, 3, 1)]
    )


def test_readme_example_runs_on_files_without_lsn(site, capsys):
    site.put(
        "accounts/a.parquet",
        [make_account_row(1, balance=balance) for balance in (10, 17)],
    )
    site.put("transactions/a.parquet", [make_transaction_row(1, amount=5)])
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    example = example.replace('"lake/landing', '"lake/landing zone')
    with mock.patch("tellerlake.runtime.build_session", return_value=site.spark):
        exec(example.replace('"lake/', f'"{site.folder}/'), {})
    assert "|1|true|10.00|17.00|5.00|2.00|" in capsys.readouterr().out.replace(" ", "")


def test_output_files_are_sorted_by_table_sort_keys(spark, sample_dir, tmp_path):
    load(CatalogedLanding.read(spark, sample_dir), Warehouse(spark, tmp_path))
    sort_keys = {
        "customers/*/*.parquet": ["id"],
        "accounts/*/*.parquet": ["customer_id", "id"],
        "transactions/txn_month=*/*/*.parquet": ["account_id", "created_at", "id"],
    }
    for pattern, columns in sort_keys.items():
        arrow_tables = [
            pq.ParquetFile(path).read(columns) for path in tmp_path.glob(pattern)
        ]
        assert sum(map(len, arrow_tables)) > 1
        assert all(
            table == table.sort_by([(c, "ascending") for c in columns])
            for table in arrow_tables
        )
