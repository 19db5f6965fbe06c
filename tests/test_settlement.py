"""Tests for settlement against a sequential reference implementation."""

from decimal import Decimal
from random import Random
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.plans.ledger import settlement
from tellerlake.plans.ledger.books import Books
from tellerlake.plans.ledger.settlement import DECISION_SUMMARY, settle
from tests.awkward import MAX_AMOUNT
from tests.support import create_dataframe, stopping_before_commit, collect_sorted_rows


def account(id, balance, group=1):
    return id, 1, "CHECKING", Decimal(balance), "USD", None, group


def make_payment_request(id, account_id, txn_type, amount, receiver_id=None):
    return id, account_id, txn_type, Decimal(amount), receiver_id, None


def settle_sequentially(accounts, requests):
    balances = {row[0]: row[3] for row in accounts}
    groups = {row[0]: row[6] for row in accounts}
    decisions = []
    for id, account_id, txn_type, amount, receiver_id, _ in sorted(set(requests)):
        txn_type = txn_type.strip(" ").lower()
        status = "COMPLETED"
        crosses_groups = txn_type == "transfer" and groups.get(
            receiver_id
        ) != groups.get(account_id)
        if account_id not in balances or amount <= 0 or crosses_groups:
            status = "REJECTED"
        elif txn_type == "deposit":
            balances[account_id] += amount
        elif txn_type in ("withdrawal", "transfer") and balances[account_id] >= amount:
            balances[account_id] -= amount
            if txn_type == "transfer":
                balances[receiver_id] += amount
        else:
            status = "FAILED"
        decisions.append((id, account_id, amount, status, balances.get(account_id)))
    return decisions


def assert_matches_sequential_settlement(spark, accounts, requests):
    input_dfs = create_dataframe(spark, "source_accounts", accounts), create_dataframe(
        spark, "payment_requests", requests
    )
    assert collect_sorted_rows(
        settle(*input_dfs).select(*DECISION_SUMMARY)
    ) == settle_sequentially(accounts, requests)


account_ids = st.integers(0, 6)
kinds = st.sampled_from(
    ["DEPOSIT", " withdrawal", "Transfer", "TRANSFER", "FEE", "DEPOSIT\t"]
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    balances=st.lists(st.integers(-2, 9), min_size=6, max_size=6),
    wishes=st.lists(
        st.tuples(account_ids, kinds, st.integers(-1, 6), st.none() | account_ids),
        min_size=30,
    ),
)
def test_arbitrary_requests_match_sequential_settlement(spark, balances, wishes):
    accounts = [account(id, balance, id // 4) for id, balance in enumerate(balances)]
    requests = [
        make_payment_request(id, *request_args)
        for id, request_args in enumerate(wishes)
    ]
    assert_matches_sequential_settlement(spark, accounts, requests[::-1] + requests[:5])


def test_balances_can_exceed_int64_range(spark):
    requests = [make_payment_request(id, 1, "DEPOSIT", MAX_AMOUNT) for id in range(12)]
    requests += [
        make_payment_request(id, 1, "TRANSFER", MAX_AMOUNT, 2) for id in range(12, 26)
    ]
    assert_matches_sequential_settlement(
        spark, [account(1, MAX_AMOUNT), account(2, 0)], requests
    )


def test_skewed_group_is_split_and_settled_in_bounded_batches(spark, small_tasks):
    rng = Random(4)
    accounts = [account(id, 50, group=min(id // 60, 1)) for id in range(70)]
    requests = []
    for id in range(1_300):
        account_id = rng.randrange(rng.choice([5, 72]))
        receiver_id = account_id // 5 * 5 + rng.randrange(5)
        txn_type = rng.choice(["DEPOSIT", "WITHDRAWAL", "TRANSFER"])
        requests.append(
            make_payment_request(
                id, account_id, txn_type, rng.randrange(60), receiver_id
            )
        )

    with mock.patch.object(settlement, "_walk", wraps=settlement._walk) as walk_spy:
        assert_matches_sequential_settlement(spark, accounts, requests)
    lane_sizes_by_batch = [
        collect_sorted_rows(call.args[0].groupBy("lane").count())
        for call in walk_spy.call_args_list
    ]
    assert max(len(batch) for batch in lane_sizes_by_batch) >= 12
    assert max(size for batch in lane_sizes_by_batch for _, size in batch) < 200


def test_hot_account_with_sufficient_funds_is_settled_without_batching(
    spark, small_tasks
):
    accounts = [account(0, 600), *(account(id, 0) for id in range(1, 30))]
    requests = [
        make_payment_request(id, 0, "TRANSFER", 1, id % 29 + 1) for id in range(600)
    ]
    with mock.patch.object(settlement, "_walk_in_waves", side_effect=AssertionError):
        assert_matches_sequential_settlement(spark, accounts, requests)


def test_ledger_posts_each_request_exactly_once(spark, tmp_path):
    accounts_df = create_dataframe(
        spark, "source_accounts", [account(1, 10), account(2, 0), account(3, 7, 2)]
    )
    first_batch = [
        make_payment_request(1, 1, "TRANSFER", 6, 2),
        make_payment_request(2, 1, "TRANSFER", 1, 3),
    ]
    second_batch = [
        make_payment_request(3, 1, "WITHDRAWAL", 5),
        make_payment_request(4, 2, "WITHDRAWAL", 6),
    ]
    ledger = Books(spark, tmp_path)
    ledger.open_accounts(accounts_df)
    ledger.post(create_dataframe(spark, "payment_requests", first_batch))

    with stopping_before_commit():
        ledger.post(create_dataframe(spark, "payment_requests", second_batch))
    ledger = Books(spark, tmp_path)
    ledger.open_accounts(accounts_df)
    ledger.post(create_dataframe(spark, "payment_requests", first_batch + second_batch))

    assert collect_sorted_rows(
        ledger.accounts().select("id", "credits", "debits", "balance")
    ) == [
        (1, 0, 6, 4),
        (2, 6, 6, 0),
        (3, 0, 0, 7),
    ]
    assert collect_sorted_rows(ledger.transactions().select("id", "status")) == [
        (1, "COMPLETED"),
        (3, "FAILED"),
        (4, "COMPLETED"),
    ]
    rejected_df = ledger.rejected_requests().select("id", "rejection")
    assert collect_sorted_rows(rejected_df) == [(2, "receiver_in_other_group")]
