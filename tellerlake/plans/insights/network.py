"""Graph analytics with accounts as nodes and completed transfers as edges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, when

from tellerlake.functions.basics import total
from tellerlake.operators.frames import named_struct, union_all
from tellerlake.operators.graph import connected_components, page_rank
from tellerlake.operators.skew import salted_join
from tellerlake.plans.bank import Bank, is_completed
from tellerlake.runtime import materialize
from tellerlake.schemas import DEPOSIT, TRANSFER


def customer_flows(bank: Bank) -> DataFrame:
    """Sum the amounts each customer sent, received and moved between their own accounts."""
    account_pairs = (
        _completed_transfers(bank)
        .groupBy("account_id", "related_account_id")
        .agg(total("amount").alias("amount"))
    )
    owners = bank.current_accounts.select("account_id", "customer_id")
    account_pairs = bank.join_on_origin(
        account_pairs, owners.toDF("account_id", "sender")
    )
    account_pairs = bank.join_on_receiver(
        account_pairs, owners.toDF("related_account_id", "receiver")
    )
    sender = col("sender")
    receiver = col("receiver")
    transfer_legs = array(
        named_struct(customer_id=sender, other=receiver, is_sender=True),
        named_struct(customer_id=receiver, other=sender, is_sender=False),
    )
    counterparty_totals = (
        account_pairs.select(inline(transfer_legs), "amount")
        .groupBy("customer_id", "other")
        .agg(
            total("amount", col("is_sender")).alias("sent"),
            total("amount", ~col("is_sender")).alias("received"),
        )
    )
    is_external = col("other") != col("customer_id")
    return counterparty_totals.groupBy("customer_id").agg(
        total("sent", is_external).alias("sent_value"),
        total("received", is_external).alias("received_value"),
        total(col("received") - col("sent"), is_external).alias("net_value"),
        total("sent", ~is_external).alias("internal_value"),
        count_if(is_external).alias("counterparties"),
    )


def find_account_components(bank: Bank) -> DataFrame:
    """Return each linked account's connected component id (the lowest account id) and size."""
    labels = connected_components(
        _completed_transfers(bank).select("account_id", "related_account_id")
    )
    components = labels.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return salted_join(labels, components, "component").select(
        col("node").alias("account_id"), "component_id", "component_size"
    )


def compute_account_pagerank(
    bank: Bank, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each linked account's PageRank, using transfer amounts as edge weights."""
    edges = (
        _completed_transfers(bank)
        .filter((col("account_id") != col("related_account_id")) & (col("amount") > 0))
        .select("account_id", "related_account_id", "amount")
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "account_id")


def trace_large_deposits(
    bank: Bank, min_deposit: Decimal = Decimal("2000.00"), max_hops: int = 4
) -> DataFrame:
    """Find the accounts reachable from a large deposit through transfers in increasing LSN order.

    Paths are never enumerated. An earlier arrival allows every outgoing transfer that a later one
    does, so it is enough to keep the earliest arrival per account and hop.
    """
    is_large_deposit = is_completed(DEPOSIT) & (col("amount") >= min_deposit)
    is_transfer = is_completed(TRANSFER) & col("related_account_id").isNotNull()
    events = bank.current_transactions.filter(is_large_deposit | is_transfer).select(
        "account_id",
        "lsn",
        when(is_transfer, col("related_account_id")).alias("receiver"),
    )
    events = materialize(events.distinct(), "fund-steps")
    deposits = events.filter("receiver IS NULL")
    transfers = events.filter("receiver IS NOT NULL")

    frontiers = [deposits.groupBy("account_id").agg(F.min("lsn").alias("arrival"))]
    for _ in range(max_hops):
        outgoing = bank.join_on_origin(transfers, frontiers[-1]).filter("lsn > arrival")
        frontiers.append(
            outgoing.groupBy(col("receiver").alias("account_id")).agg(
                F.min("lsn").alias("arrival")
            )
        )
    return (
        union_all(
            frontier.withColumn("hops", lit(hops))
            for hops, frontier in enumerate(frontiers)
        )
        .groupBy("account_id")
        .agg(F.min("hops").alias("hops"), F.min("arrival").alias("first_lsn"))
    )


def _completed_transfers(bank: Bank) -> DataFrame:
    has_receiver = col("related_account_id").isNotNull()
    return bank.current_transactions.filter(is_completed(TRANSFER) & has_receiver)
