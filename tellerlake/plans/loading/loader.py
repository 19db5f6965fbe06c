"""Incremental load: discover, validate and append new landing files, then update the ledger.

Each run processes all its files as one batch using a fixed number of Spark jobs. Rows and ledger
entries are committed atomically, so a run interrupted at any point can be retried without
creating duplicates.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, size, when

from tellerlake.functions.basics import count_or_zero
from tellerlake.operators.frames import distinct_values, empty_frame, union_all
from tellerlake.operators.skew import find_hot_keys, salted_join
from tellerlake.plans.loading.files import (
    classify_objects,
    lacks_etag,
    missing_columns,
    with_load_time,
)
from tellerlake.plans.loading.rules import (
    cast_and_validate,
    is_invalid,
    quarantine_rows,
)
from tellerlake.plans.loading.warehouse import (
    LEDGER,
    Warehouse,
    append_rows,
    record_files,
)
from tellerlake.runtime import cached, run_in_parallel, temporary_scratch
from tellerlake.schemas import ENTITIES, LINEAGE_COLUMNS, LINEAGE_SCHEMA, Entity
from tellerlake.sources.landing import LandingZone
from tellerlake.sources.store import Commit, Layout

log = logging.getLogger(__name__)

REFUSED_FILES = "refused_files"
QUARANTINED_ROWS = "quarantined_rows"
LAST_OUTCOMES = "last_outcomes"

IGNORED = "ignored"
SKIPPED = "skipped"
LOADED = "loaded"
FAILED = "failed"
BLOCKED = "blocked"
REFUSALS = ["no_etag", "unreadable", "empty", "missing_columns", "bad_rows"]


class OnFault(Enum):
    """How a load handles a file that fails validation."""

    SET_FILE_ASIDE = "set-file-aside"
    SET_ROWS_ASIDE = "set-rows-aside"
    STOP = "stop"


class FileFailure(NamedTuple):
    """The file that stopped a fail-fast load."""

    object_key: str
    reason: str


@dataclass(frozen=True)
class LoadReport:
    """The results of one load run.

    ``files`` has one row per listed object, with its individual ``outcome``, its ``state`` in this
    run, and ``rows_loaded``. Outcome and state differ only from a fail-fast load's failure onward.
    """

    files: DataFrame
    states: Counter[str]
    failure: FileFailure | None

    def summary(self) -> dict[str, object]:
        return {
            "processed": self.states[LOADED],
            "skipped": self.states[SKIPPED],
            "refused": sum(self.states[state] for state in (*REFUSALS, FAILED)),
            "blocked": self.states[BLOCKED],
            "failure": self.failure and self.failure._asdict(),
        }


def load(
    landing: LandingZone,
    warehouse: Warehouse,
    on_fault: OnFault = OnFault.SET_FILE_ASIDE,
    entities: Sequence[Entity] = ENTITIES,
) -> LoadReport:
    """Load the given tables' files whose ``(object_key, etag)`` is not yet in the ledger.

    By default, one invalid row rejects its whole file but no others. ``SET_ROWS_ASIDE`` quarantines
    invalid rows and loads the rest. ``STOP`` loads only files before the first invalid file in key
    order. Rejected files are not recorded in the ledger, so the next run retries them.
    """
    with temporary_scratch(warehouse.store.spark), warehouse.store.commit() as commit:
        listing = _precheck_objects(
            classify_objects(landing.objects(), entities), warehouse.table(LEDGER)
        )
        listing = landing.inspect(listing, col("outcome").isNull())
        with cached(listing):
            pending_files = listing.filter(col("outcome").isNull())
            pending_tables = distinct_values(pending_files, "table_name")
            tables = [
                _LandedTable(landing, e, pending_files)
                for e in entities
                if e.name in pending_tables
            ]
            rows = [table.conformed(pending_files) for table in tables]
            outcomes = commit.replace(
                LAST_OUTCOMES, _validate_files(listing, rows, on_fault)
            )
        failure = _first_failure(outcomes) if on_fault is OnFault.STOP else None
        files = _with_state(outcomes, failure)
        report = LoadReport(files, _write(commit, files, tables), failure)
        commit.set_note("last_load", report.summary())
    log.log(
        logging.ERROR if failure else logging.INFO, "Load ended: %s", report.summary()
    )
    return report


class _LandedTable:
    """One table's landed rows, read once for validation and again for loading."""

    def __init__(self, landing: LandingZone, entity: Entity, files: DataFrame):
        self.entity = entity
        self._rows = landing.rows(entity, self._own(files))
        self._large_files = find_hot_keys(self._rows, "object_key")

    def conformed(self, files: DataFrame) -> DataFrame:
        table_files = self._own(files).selectExpr(
            "object_key", "modified_at AS landed_at"
        )
        rows = salted_join(self._rows, table_files, "object_key", hot=self._large_files)
        return cast_and_validate(rows, self.entity)

    def _own(self, files: DataFrame) -> DataFrame:
        return files.filter(col("table_name") == self.entity.name)


def _precheck_objects(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set ``outcome`` for objects that do not need to be read; leave it null for the rest."""
    outcome = (
        when(col("table_name").isNull(), IGNORED)
        .when(lacks_etag(), "no_etag")
        .when(col("loaded_at").isNotNull(), SKIPPED)
    )
    return with_load_time(objects, ledger).withColumn("outcome", outcome)


def _validate_files(
    listing: DataFrame, rows: Sequence[DataFrame], on_fault: OnFault
) -> DataFrame:
    """Set each inspected file's ``outcome`` from its schema and row validation errors."""
    empty_df = empty_frame(listing.sparkSession, f"{LINEAGE_SCHEMA}, faulty boolean")
    flagged_dfs = (
        df.select(*LINEAGE_COLUMNS, is_invalid().alias("faulty")) for df in rows
    )
    file_stats = (
        union_all([empty_df, *flagged_dfs])
        .groupBy("object_key")
        .agg(
            F.count("*").alias("row_count"),
            count_if("faulty").alias("bad_rows"),
            F.min(when(col("faulty"), col("row_no"))).alias("first_bad_row"),
        )
    )
    reject_whole_file = lit(on_fault is not OnFault.SET_ROWS_ASIDE)
    row_count_mismatch = col("stored_rows") != count_or_zero("row_count")
    validation_outcome = (
        when(col("unreadable") | row_count_mismatch, "unreadable")
        .when((col("size_bytes") == 0) | col("row_count").isNull(), "empty")
        .when(size(missing_columns()) > 0, "missing_columns")
        .when(reject_whole_file & (col("bad_rows") > 0), "bad_rows")
        .otherwise(LOADED)
    )
    return listing.join(file_stats, "object_key", "left").select(
        "object_key",
        "etag",
        "modified_at",
        "table_name",
        coalesce("outcome", validation_outcome).alias("outcome"),
        when(col("outcome").isNull(), missing_columns()).alias("missing_columns"),
        count_or_zero("row_count").alias("row_count"),
        count_or_zero("bad_rows").alias("bad_rows"),
        "first_bad_row",
    )


def _first_failure(outcomes: DataFrame) -> FileFailure | None:
    first = outcomes.filter(col("outcome").isin(REFUSALS)).orderBy("object_key").first()
    return None if first is None else FileFailure(first.object_key, first.outcome)


def _with_state(outcomes: DataFrame, failure: FileFailure | None) -> DataFrame:
    state = col("outcome")
    if failure is not None:
        state = (
            when((state == IGNORED) | (col("object_key") < failure.object_key), state)
            .when(col("object_key") == failure.object_key, FAILED)
            .otherwise(BLOCKED)
        )
    rows_loaded = when(state == LOADED, col("row_count") - col("bad_rows")).otherwise(0)
    return outcomes.withColumns({"state": state, "rows_loaded": rows_loaded})


def _write(
    commit: Commit, files: DataFrame, tables: Sequence[_LandedTable]
) -> Counter[str]:
    """Write rows, then the ledger, and return the number of files in each state."""
    stats = (
        files.groupBy("state", "table_name")
        .agg(F.count("*"), F.sum("bad_rows"))
        .collect()
    )
    invalid_counts = {
        table: invalid for state, table, _, invalid in stats if state == LOADED
    }
    state_counts: Counter[str] = Counter()
    for state, _, count, _ in stats:
        state_counts[state] += count

    accepted_files = files.filter(col("state") == LOADED)
    write_tasks = [
        partial(
            _record_rejected_files,
            commit,
            files,
            [table.entity.name for table in tables],
        )
    ]
    quarantine_dfs = []
    for table in (table for table in tables if table.entity.name in invalid_counts):
        rows = table.conformed(accepted_files)
        if invalid_counts[table.entity.name]:
            quarantine_dfs.append(quarantine_rows(rows, table.entity))
            rows = rows.filter(~is_invalid())
        write_tasks.append(partial(append_rows, commit, table.entity, rows))
    if quarantine_dfs:
        write_tasks.append(
            partial(
                commit.append, QUARANTINED_ROWS, union_all(quarantine_dfs), Layout()
            )
        )
    run_in_parallel(commit.spark, write_tasks)
    if state_counts[LOADED]:
        record_files(commit, accepted_files)
    return state_counts


def _record_rejected_files(commit: Commit, files: DataFrame, tables: list[str]) -> None:
    """Refresh the table of currently rejected files, removing any that have been fixed."""
    rejected = files.filter(col("outcome").isin(REFUSALS)).drop("state", "rows_loaded")
    rejected = rejected.withColumnRenamed("outcome", "reason")
    if REFUSED_FILES in commit.tables:
        other_rejections = commit.read(REFUSED_FILES).filter(
            ~col("table_name").isin(tables)
        )
        rejected = rejected.unionByName(other_rejections)
    commit.replace(REFUSED_FILES, rejected, Layout())
