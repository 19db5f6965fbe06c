"""Validate the source database's constraints in the warehouse, which does not enforce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    struct,
)

from tellerlake.functions.basics import label, true_condition_names
from tellerlake.operators.frames import named_struct, union_all
from tellerlake.operators.skew import find_hot_keys, salted_join
from tellerlake.plans.bank import Bank, current_rows
from tellerlake.schemas import CURRENCY_LENGTH

# Maximum length, in characters, of each text column in the source database.
MAX_LENGTHS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255},
    "accounts": {"account_type": 50},
    "transactions": {"txn_type": 50, "status": 20},
}


def find_constraint_violations(bank: Bank) -> DataFrame:
    """Return one row per length, sign or uniqueness violation in the current rows."""
    other_rules: dict[str, dict[str, Column]] = {
        "customers": {"email_unique": col("email_holders") > 1},
        "accounts": {
            "currency_length": length("currency") != CURRENCY_LENGTH,
            "balance_negative": col("balance") < 0,
        },
        "transactions": {"amount_not_positive": col("amount") <= 0},
    }
    current = {name: current_rows(versions) for name, versions in bank.tables.items()}
    email_counts = (
        current["customers"].groupBy("email").agg(count("*").alias("email_holders"))
    )
    current["customers"] = salted_join(
        current["customers"],
        email_counts.filter(col("email_holders") > 1),
        "email",
        "left",
        find_hot_keys(bank.customers, "email"),
    )

    def find_violations(name: str) -> DataFrame:
        length_rules = {
            f"{c}_length": length(c) > limit for c, limit in MAX_LENGTHS[name].items()
        }
        violated_rules = true_condition_names({**length_rules, **other_rules[name]})
        return current[name].select(
            lit(name).alias("table_name"), "id", explode(violated_rules).alias("rule")
        )

    return union_all(find_violations(name) for name in current)


def find_orphan_rows(bank: Bank) -> DataFrame:
    """Return one row for each foreign key in a current row that references a missing parent."""
    orphan_accounts = bank.join_on_owner(
        bank.current_accounts.select("account_id", "customer_id"),
        bank.customer_ids,
        "anti",
    ).select(
        lit("accounts.customer_id").alias("foreign_key"),
        col("account_id").alias("child_id"),
        col("customer_id").alias("missing_id"),
    )
    foreign_keys = (
        named_struct(foreign_key=f"transactions.{column}", missing_id=col(column))
        for column in ("account_id", "related_account_id")
    )
    account_refs = bank.current_transactions.select(
        col("transaction_id").alias("child_id"), inline(array(*foreign_keys))
    ).dropna(subset=["missing_id"])
    accounts = bank.accounts.select(col("id").alias("missing_id")).distinct()
    return orphan_accounts.unionByName(
        salted_join(account_refs, accounts, "missing_id", "anti", bank.hot_accounts)
    )


def find_duplicate_keys(bank: Bank) -> DataFrame:
    """Return duplicate ids, with separate counts of distinct versions and replayed rows."""

    def find_duplicates(name: str) -> DataFrame:
        return (
            bank.tables[name]
            .groupBy(lit(name).alias("table_name"), "id")
            .agg(
                count("*").alias("row_count"),
                count_distinct("lsn").alias("versions"),
                (count("*") - count_distinct("lsn")).alias("replays"),
                F.min("lsn").alias("first_lsn"),
                F.max("lsn").alias("last_lsn"),
            )
            .filter(col("row_count") > 1)
        )

    return union_all(find_duplicates(name) for name in bank.tables)


def find_duplicate_emails(bank: Bank) -> DataFrame:
    """Return customers sharing a normalized email, each mapped to the earliest-created one."""
    customers = bank.current_customers.filter(col("email") != "").select(
        "customer_id", "email", "created_at"
    )
    duplicate_groups = (
        customers.groupBy("email")
        .agg(
            F.min(struct("created_at", "customer_id"))["customer_id"].alias(
                "survivor_id"
            ),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    hot_keys = find_hot_keys(bank.customers, label("email"))
    return salted_join(customers, duplicate_groups, "email", hot=hot_keys).select(
        "customer_id", "email", "survivor_id", "group_size"
    )
