"""Data quality checks and customer deletion for the ``bank_*`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.bank import Bank
from tellerlake.plans.marts.staging import staged_tables
from tellerlake.plans.quality import constraints
from tellerlake.plans.quality.checks import SOURCE_CHECKS, check_layers, failing_values
from tellerlake.plans.quality.removal import Removal
from tellerlake.runtime import new_scratch_dir
from tellerlake.sources.store import Store
from tellerlake.sources.tables import read_table


def run_source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null and uniqueness checks on the raw tables and staging views."""
    return check_layers(Bank.read(spark, data_dir))


def source_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate values that fail the declared checks on the staging views."""
    return failing_values(staged_tables(Bank.read(spark, data_dir)), SOURCE_CHECKS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate warehouse ids, distinguishing replays from updates."""
    return constraints.find_duplicate_keys(Bank.read(spark, data_dir))


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current rows that violate the source's uniqueness, length or sign constraints."""
    return constraints.find_constraint_violations(Bank.read(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current rows that violate any of the three foreign key constraints."""
    return constraints.find_orphan_rows(Bank.read(spark, data_dir))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers sharing a normalized email, each with the surviving record's id."""
    return constraints.find_duplicate_emails(Bank.read(spark, data_dir))


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletion requests to a scratch copy of the bank tables and report each outcome."""
    requests = read_table(spark, data_dir, "deletion_requests")
    plan = Removal.decide(Bank.read(spark, data_dir), requests)
    plan.write_to(Store(spark, new_scratch_dir(spark, "after-removal")))
    return plan.report()
