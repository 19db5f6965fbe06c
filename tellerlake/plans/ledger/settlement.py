"""Settle deposits, withdrawals and transfers in id order without overdrawing any account.

Whether a request completes depends on earlier outcomes, so a window function cannot compute it.
However, transfers stay within an account group, so each group can be settled independently, with
the ``lane`` column as its partition key. Spark validates the requests, repartitions them by
``lane`` and sorts them; each task then processes its requests sequentially, batch by batch.

A hot group (one with too many requests for a single task) is split first. Accounts that stay
solvent without incoming transfers need no sequential pass: all their requests complete, and their
transfers become plain credits to the other accounts. The remaining accounts are split into the
connected components of their transfer graph. A component that is still too large is settled in
waves (consecutive id ranges), each starting from the balances left by the previous waves. Balances
are then computed in parallel with running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, inline, lit, when

from tellerlake.functions.basics import from_cents, label, to_cents
from tellerlake.operators.frames import empty_frame, named_struct, union_all
from tellerlake.operators.graph import connected_components
from tellerlake.operators.skew import PIECES, HotKeys, find_hot_keys, salted_join
from tellerlake.operators.timeline import Timeline, running_sum
from tellerlake.plans.ledger import settlement_task
from tellerlake.runtime import (
    materialize,
    rows_per_task,
    new_scratch_dir,
    register_pickle_by_value,
)
from tellerlake.schemas import DEPOSIT, MONEY_TOTAL, TRANSFER, WITHDRAWAL
from tellerlake.sources.store import Store

register_pickle_by_value(settlement_task)

# COMPLETED and FAILED match the source database; REJECTED marks requests that never reach it.
COMPLETED = "COMPLETED"
FAILED = "FAILED"
REJECTED = "REJECTED"

REQUEST_COLUMNS = [
    "id",
    "account_id",
    "txn_type",
    "amount",
    "related_account_id",
    "created_at",
]
DECISION_SUMMARY = ["id", "account_id", "amount", "status", "balance_after"]

_CENTS = "decimal(38,0)"

# Each wave costs a few Spark jobs, so it gets several tasks' worth of rows to amortize that.
_TASKS_PER_WAVE = 5


def settle(
    accounts: DataFrame, requests: DataFrame, decided_ids: DataFrame | None = None
) -> DataFrame:
    """Return each distinct request with its ``status``, ``rejection`` reason and ``balance_after``.

    ``accounts`` has one row per ``id``, with its ``balance`` and ``group_id``. Requests whose
    ``id`` is in ``decided_ids`` are excluded.
    """
    rows_per_wave = rows_per_task(requests.sparkSession) * _TASKS_PER_WAVE
    steps = _to_settlement_steps(_validate_requests(accounts, requests, decided_ids))
    hot_groups = _find_hot_groups(accounts, requests, rows_per_wave)
    if not hot_groups:
        return _to_decisions(_walk(steps))

    steps = materialize(hot_groups.annotate(steps, "lane"), "settlement-steps")
    regular_steps, hot_steps = (
        steps.filter(f"{PIECES} {op} 1").drop(PIECES) for op in "=>"
    )
    hot_settled = _with_running_net_change(_settle_hot_groups(hot_steps, rows_per_wave))
    return _to_decisions(_walk(regular_steps)).unionByName(_to_decisions(hot_settled))


def _find_hot_groups(
    accounts: DataFrame, requests: DataFrame, rows_per_wave: int
) -> HotKeys:
    counts = requests.groupBy(col("account_id").alias("id")).count()
    num_waves = ceil(F.sum("count") / rows_per_wave).alias("waves")
    groups = (
        counts.join(accounts.select("id", "group_id"), "id")
        .groupBy("group_id")
        .agg(num_waves)
    )
    return HotKeys.of(groups.filter("waves > 1"))


def _receiver() -> Column:
    return when(label("txn_type") == TRANSFER, col("related_account_id"))


def _validate_requests(
    accounts: DataFrame, requests: DataFrame, decided_ids: DataFrame | None
) -> DataFrame:
    """Add each request's ``opening`` balance, ``group_id`` and ``rejection`` reason, if any."""
    senders = accounts.select(
        col("id").alias("account_id"),
        col("balance").cast(MONEY_TOTAL).alias("opening"),
        "group_id",
    )
    receivers = accounts.select(
        col("id").alias("receiver"), col("group_id").alias("to_group")
    )
    df = (
        requests.select(*REQUEST_COLUMNS).distinct().withColumn("receiver", _receiver())
    )
    if decided_ids is not None:
        df = df.join(decided_ids, "id", "anti")
    df = salted_join(
        df, senders, "account_id", "left", find_hot_keys(requests, "account_id")
    )
    df = salted_join(
        df, receivers, "receiver", "left", find_hot_keys(requests, _receiver())
    )
    rejection = (
        when(col("group_id").isNull(), "unknown_account")
        .when(col("amount") <= 0, "amount_not_positive")
        .when(
            (label("txn_type") == TRANSFER) & col("to_group").isNull(),
            "unknown_receiver",
        )
        .when(col("to_group") != col("group_id"), "receiver_in_other_group")
    )
    return df.withColumn("rejection", rejection)


def _to_settlement_steps(validated: DataFrame) -> DataFrame:
    """Convert validated requests to the input schema of ``settlement_task.apply_in_order``."""
    txn_type = label("txn_type")
    cents = to_cents("amount")
    is_valid = col("rejection").isNull()
    change = (
        when(is_valid & (txn_type == DEPOSIT), cents)
        .when(is_valid & txn_type.isin(WITHDRAWAL, TRANSFER), -cents)
        .otherwise(0)
    )
    return validated.select(
        *REQUEST_COLUMNS,
        "opening",
        "rejection",
        # Requests for unknown accounts change no balances, so they can go to any partition.
        coalesce("group_id", "id").alias("lane"),
        change.alias("change"),
        ((col("amount") - col("opening")) * 100).cast(_CENTS).alias("needed"),
        when(is_valid, col("receiver")).alias("receiver"),
    )


def _walk(steps: DataFrame) -> DataFrame:
    """Settle the steps of each ``lane`` sequentially, in id order.

    Adds ``completed`` and ``moved``, the account's running net change in cents.
    """
    output_template = steps.drop(*settlement_task.USED_UP).selectExpr(
        "*", "true AS completed", f"CAST(0 AS {_CENTS}) AS moved"
    )
    return (
        steps.repartition("lane")
        .sortWithinPartitions("lane", "id")
        .mapInArrow(settlement_task.apply_in_order, output_template.schema.toNullable())
    )


def _to_decisions(settled: DataFrame) -> DataFrame:
    status = (
        when(col("rejection").isNotNull(), REJECTED)
        .when(col("completed"), COMPLETED)
        .otherwise(FAILED)
    )
    balance = col("opening") + from_cents("moved")
    return settled.select(
        *REQUEST_COLUMNS,
        status.alias("status"),
        "rejection",
        balance.alias("balance_after"),
    )


def _settle_hot_groups(steps: DataFrame, rows_per_wave: int) -> DataFrame:
    """Add ``completed``, running the sequential pass only for accounts at risk of overdraft."""
    at_risk = materialize(_accounts_at_risk(steps), "accounts-at-risk")
    can_complete = col("change") != 0
    if at_risk.isEmpty():
        return steps.withColumn("completed", can_complete)

    flagged = steps.select("id", *settlement_task.STEP_COLUMNS)
    for join_key, flag in (
        ("account_id", "sender_at_risk"),
        ("receiver", "receiver_at_risk"),
    ):
        risk_flags = at_risk.toDF(join_key).withColumn(flag, lit(True))
        flagged = salted_join(
            flagged,
            risk_flags,
            join_key,
            "left",
            find_hot_keys(steps, join_key),
            distinct=True,
        )
    requests = flagged.filter("sender_at_risk").withColumn(
        "receiver", when(col("receiver_at_risk"), col("receiver"))
    )
    credits = flagged.filter("sender_at_risk IS NULL AND receiver_at_risk").selectExpr(
        "id", "receiver AS account_id", "-change AS change"
    )
    at_risk_steps = union_all([requests, credits]).select(
        "id", *settlement_task.STEP_COLUMNS
    )
    outcomes = _walk_in_waves(_split_by_component(at_risk_steps), rows_per_wave).select(
        "id", "completed"
    )
    settled = steps.join(outcomes, "id", "left")
    completed = coalesce("completed", can_complete)
    return materialize(settled.withColumn("completed", completed), "decided-steps")


def _accounts_at_risk(steps: DataFrame) -> DataFrame:
    """Return accounts with a debit that their opening balance and own deposits do not cover."""
    account_steps = steps.select("account_id", "id", "change", "needed")
    return (
        Timeline.fit(account_steps, "account_id", "id")
        .annotate(account_steps, moved=running_sum(col("change").cast(_CENTS)))
        .filter("change < 0 AND moved - change < needed")
        .select("account_id")
        .distinct()
    )


def _with_running_net_change(settled: DataFrame) -> DataFrame:
    """Add ``moved``, the account's running net change in cents, including incoming transfers."""
    cents = when(col("completed"), col("change")).otherwise(0).cast(_CENTS)
    leg_structs = array(
        named_struct(account_id=col("account_id"), cents=cents, is_own=True),
        named_struct(account_id=col("receiver"), cents=-cents, is_own=False),
    )
    legs = settled.select("id", inline(leg_structs)).dropna(subset=["account_id"])
    timeline = Timeline.fit(legs, "account_id", "id")
    running_totals = timeline.annotate(legs, ["is_own"], moved=running_sum("cents"))
    return settled.join(running_totals.filter("is_own").select("id", "moved"), "id")


def _split_by_component(steps: DataFrame) -> DataFrame:
    """Assign a separate ``lane`` to each connected component of the graph of valid transfers."""
    components = connected_components(steps.select("account_id", "receiver").dropna())
    joined = salted_join(
        steps.drop("lane"), components.toDF("account_id", "lane"), "account_id", "left"
    )
    return materialize(
        joined.withColumn("lane", coalesce("lane", "account_id")), "split-lanes"
    )


def _walk_in_waves(steps: DataFrame, rows_per_wave: int) -> DataFrame:
    timeline = Timeline.fit(steps, "lane", "id", rows_per_wave)
    if not timeline.cuts:
        return _walk(steps)
    spark = steps.sparkSession
    waves = materialize(
        steps.withColumn("wave", timeline.piece()), "waves", partition_by="wave"
    )
    carryover = empty_frame(spark, f"account_id bigint, earlier {_CENTS}")
    prior_change = coalesce("earlier", lit(0))
    with Store(spark, new_scratch_dir(spark, "walked-waves")).commit() as commit:
        for wave in range(max(map(len, timeline.cuts.values())) + 1):
            wave_steps = waves.filter(col("wave") == wave).join(
                carryover, "account_id", "left"
            )
            settled = _walk(
                wave_steps.drop("wave").withColumn(
                    "needed", col("needed") - prior_change
                )
            )
            settled = settled.withColumn("moved", col("moved") + prior_change).drop(
                "earlier"
            )
            carryover = commit.replace(
                "carried", _carry(carryover, commit.append("walked", settled))
            )
        return commit.read("walked")


def _carry(carryover: DataFrame, settled: DataFrame) -> DataFrame:
    """Return each account's cumulative net change in cents over all waves so far."""
    completed = settled.filter("completed")
    return (
        carryover.union(completed.select("account_id", "change"))
        .union(completed.select("receiver", -col("change")).dropna())
        .groupBy("account_id")
        .agg(F.sum("earlier").alias("earlier"))
    )
