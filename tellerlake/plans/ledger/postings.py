"""Derive credit and debit postings from completed transactions and compute account balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    inline,
    max_by,
    min_by,
    when,
)

from tellerlake.functions.basics import count_or_zero, money_or_zero, total
from tellerlake.functions.times import utc_month
from tellerlake.operators.frames import named_struct
from tellerlake.operators.skew import salted_join
from tellerlake.operators.timeline import Timeline, running_sum
from tellerlake.plans.bank import (
    Bank,
    clean_transactions,
    current_rows,
    is_completed,
    version_order,
)
from tellerlake.schemas import DEPOSIT, MONEY_TOTAL, TRANSFER, TXN_TYPES


def transaction_legs(transactions: DataFrame) -> DataFrame:
    """Explode cleaned transactions into one row per leg, with an ``is_credit`` flag.

    A completed deposit credits its account and a withdrawal debits it. A transfer debits it and
    credits the receiver, if there is one. Other types and statuses produce no legs.
    """
    primary_leg = named_struct(
        account_id=col("account_id"), is_credit=col("txn_type") == DEPOSIT
    )
    receiver = when(col("txn_type") == TRANSFER, col("related_account_id"))
    other_columns = [name for name in transactions.columns if name != "account_id"]
    return (
        transactions.filter(is_completed() & col("txn_type").isin(*TXN_TYPES))
        .select(
            *other_columns,
            inline(
                array(primary_leg, named_struct(account_id=receiver, is_credit=True))
            ),
        )
        .filter(col("account_id").isNotNull())
    )


def credit_and_debit_totals() -> list[Column]:
    return [
        total("amount", col("is_credit")).alias("credits"),
        total("amount", ~col("is_credit")).alias("debits"),
    ]


def running_balances(bank: Bank) -> DataFrame:
    """Compute the account balance after each posting, in transaction order with debits first."""
    bank = bank.in_log_order()
    timeline = Timeline.fit(
        transaction_legs(clean_transactions(bank.transactions)),
        "account_id",
        "transaction_id",
    )
    postings = _postings(bank, _captured_balances(bank), "transaction_id").withColumn(
        "signed_amount", when(col("is_credit"), col("amount")).otherwise(-col("amount"))
    )
    return timeline.annotate(
        postings, ["is_credit"], moved=running_sum("signed_amount")
    ).select(
        "account_id",
        "transaction_id",
        when(col("is_credit"), "credit").otherwise("debit").alias("side"),
        "signed_amount",
        (col("opening_balance") + col("moved"))
        .cast(MONEY_TOTAL)
        .alias("balance_after"),
    )


def reconciliation(bank: Bank) -> DataFrame:
    """Reconcile each account's latest captured balance against its first plus later postings."""
    bank = bank.in_log_order()
    balances = _captured_balances(bank)
    posting_totals = (
        _postings(bank, balances)
        .groupBy("account_id")
        .agg(count("*").alias("postings"), *credit_and_debit_totals())
    )
    expected = col("opening_balance") + money_or_zero(col("credits") - col("debits"))
    difference = col("current_balance") - expected
    return balances.join(posting_totals, "account_id", "left").select(
        "account_id",
        "opening_balance",
        count_or_zero("postings").alias("postings"),
        expected.alias("expected_balance"),
        "current_balance",
        difference.alias("difference"),
        (difference == 0).alias("reconciled"),
    )


def statements(bank: Bank) -> DataFrame:
    """Build a statement for each account and month with postings.

    The running balance is computed over monthly totals, so the window is small for any account.
    """
    bank = bank.in_log_order()
    monthly_totals = (
        _postings(bank, _captured_balances(bank), "created_at")
        .groupBy(
            "account_id", utc_month("created_at").alias("txn_month"), "opening_balance"
        )
        .agg(count("*").alias("postings"), *credit_and_debit_totals())
    )
    net = col("credits") - col("debits")
    window = Window.partitionBy("account_id").orderBy("txn_month")
    return monthly_totals.withColumn(
        "closing", col("opening_balance") + F.sum(net).over(window)
    ).select(
        "account_id",
        "txn_month",
        "postings",
        (col("closing") - net).alias("opening_balance"),
        "credits",
        "debits",
        col("closing").alias("closing_balance"),
    )


def balance_roll_forward(bank: Bank, since_load: int) -> DataFrame:
    """Roll each account's balance forward from before ``since_load`` to its current value.

    ``bank`` must come from a warehouse; LSNs are not required. ``net_posted`` is the net amount
    posted by the current transactions minus the net amount posted before that load;
    ``unexplained`` is the rest of the balance change. Accounts flagged ``is_new`` use their first
    loaded balance as the opening balance.
    """
    is_prior_load = col("load_no").isNull() | (col("load_no") < since_load)
    order = version_order(bank.accounts)
    prior_balance = max_by("balance", when(is_prior_load, order))
    balances = bank.accounts.groupBy(col("id").alias("account_id")).agg(
        bool_and(~is_prior_load).alias("is_new"),
        coalesce(prior_balance, min_by("balance", order)).alias("opening_balance"),
        max_by("balance", order).alias("closing_balance"),
    )

    def build_legs(versions: DataFrame, add_credits: bool) -> DataFrame:
        legs = transaction_legs(clean_transactions(current_rows(versions)))
        return legs.select(
            "account_id", "amount", (col("is_credit") == add_credits).alias("adds")
        )

    changed = bank.transactions.join(
        bank.transactions.filter(~is_prior_load), "id", "semi"
    )
    net = total("amount", col("adds")) - total("amount", ~col("adds"))
    deltas = build_legs(changed, True).union(
        build_legs(changed.filter(is_prior_load), False)
    )
    return (
        balances.join(
            deltas.groupBy("account_id").agg(net.alias("net_posted")),
            "account_id",
            "left",
        )
        .withColumn("net_posted", money_or_zero("net_posted"))
        .withColumn(
            "unexplained", expr("closing_balance - opening_balance - net_posted")
        )
    )


def _captured_balances(bank: Bank) -> DataFrame:
    return bank.accounts.groupBy(col("id").alias("account_id")).agg(
        F.min("lsn").alias("opening_lsn"),
        min_by("balance", "lsn").alias("opening_balance"),
        max_by("balance", "lsn").alias("current_balance"),
    )


def _postings(bank: Bank, balances: DataFrame, *columns: str) -> DataFrame:
    """Return the legs logged after their account was first captured.

    Earlier legs are already included in the opening balance.
    """
    legs = transaction_legs(bank.current_transactions).select(
        "account_id", "is_credit", "amount", "lsn", *columns
    )
    joined = salted_join(legs, balances, "account_id", hot=bank.hot_accounts)
    return joined.filter(col("lsn") > col("opening_lsn"))
