"""Tests for declarative data quality checks and cascading customer deletion."""

from decimal import Decimal

import pytest

from tellerlake.plans.bank import Bank
from tellerlake.plans.quality.checks import (
    Check,
    all_passed,
    failing_values,
    run_checks,
)
from tellerlake.plans.quality.removal import BLOCKED_CUSTOMERS, Removal
from tellerlake.sources.store import Store
from tests.support import (
    at,
    create_dataframe,
    stopping_before_commit,
    collect_sorted_rows,
)


def test_checks_count_nulls_and_duplicates_and_report_errors(spark):
    rows = [(1, "a"), (2, "a"), (3, "a"), (None, "b"), (None, None)]
    tables = {"t": spark.createDataFrame(rows, "id int, name string")}
    checks = [
        Check("t", column, check_type)
        for column in ("id", "name")
        for check_type in ("not_null", "unique")
    ]
    checks += [Check("t", "absent", "unique"), Check("absent", "id", "unique")]
    results_df = run_checks(tables, checks)
    assert collect_sorted_rows(results_df) == [
        ("absent", "id", "unique", "error", None),
        ("t", "absent", "unique", "error", None),
        ("t", "id", "not_null", "fail", 2),
        ("t", "id", "unique", "pass", 0),
        ("t", "name", "not_null", "fail", 1),
        ("t", "name", "unique", "fail", 1),
    ]
    assert not all_passed(results_df.filter("status <> 'fail'").collect())
    assert collect_sorted_rows(failing_values(tables, checks)) == [
        ("t", "id", "not_null", None, 2),
        ("t", "name", "not_null", None, 1),
        ("t", "name", "unique", "a", 3),
    ]


def test_unknown_check_type_is_rejected():
    with pytest.raises(ValueError, match="positive"):
        Check("t", "id", "positive")


def test_deletion_cascades_and_preserves_other_rows(spark, tmp_path):
    def make_account(id, customer_id, lsn=1):
        return id, customer_id, "SAVINGS", Decimal(1), "USD", at(), lsn

    def make_transfer(id, account_id, receiver_id):
        return id, account_id, "TRANSFER", Decimal(1), receiver_id, "FAILED", at(), 1

    # Customer 1 is deleted. Customer 2 received a transfer from them and is retained.
    # Account 12 now belongs to customer 3.
    deleted_rows = {
        "customers": [(1, "A", "A", "a", at(), lsn) for lsn in (1, 1, 2)],
        "accounts": [
            make_account(10, 1),
            make_account(11, 3),
            make_account(11, 1, lsn=2),
        ],
        "transactions": [make_transfer(1, 10, 11), make_transfer(2, 11, 20)],
    }
    retained_rows = {
        "customers": [(2, "B", "B", "b", at(), 1)] * 2,
        "accounts": [
            make_account(12, 1),
            make_account(12, 3, lsn=2),
            make_account(20, 2),
        ],
        "transactions": [make_transfer(3, 12, None), make_transfer(4, 20, 12)],
    }
    bank = Bank(
        *(
            create_dataframe(
                spark, f"bank_{name}", deleted_rows[name] + retained_rows[name]
            )
            for name in deleted_rows
        )
    )
    requests_df = create_dataframe(
        spark, "deletion_requests", [(id, None) for id in (1, 1, 2, 3)]
    )

    deletion_plan = Removal.decide(bank, requests_df)
    with stopping_before_commit():
        deletion_plan.write_to(Store(spark, tmp_path))
    target = Store(spark, tmp_path)
    deletion_plan.write_to(target)
    assert collect_sorted_rows(deletion_plan.report()) == [
        (1, "deleted", 3, 3, 2),
        (2, "blocked", 0, 0, 0),
        (3, "unknown", 0, 0, 0),
    ]
    assert {
        name: collect_sorted_rows(target.read(name)) for name in retained_rows
    } == retained_rows
    assert collect_sorted_rows(target.read(BLOCKED_CUSTOMERS)) == [(2,)]
