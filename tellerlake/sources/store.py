"""Versioned Parquet tables with atomic multi-table commits.

Spark writes each batch of rows to new folders::

    <root>/<table>/[<column>=<value>/]write=<id>/part-*.parquet

A small numbered JSON manifest under ``<root>/_commits`` then lists the folders that make up each
table, and readers use the latest one. A job that fails before writing its manifest leaves no
visible changes, so it is safe to retry. Files are never overwritten or deleted. A store supports
only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tellerlake.operators.frames import empty_frame
from tellerlake.runtime import run_in_parallel
from tellerlake.sources.folders import Folder

_WRITE, _COMMITS = "write", "_commits"
_SCHEMA_FOLDER = f"{_WRITE}=00000000-schema"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """Partitioning, sort order and compression settings for a table's files.

    With ``rebalance``, Spark first coalesces small partitions and splits large ones to produce
    evenly sized files. Disable it if the data is already partitioned appropriately.
    """

    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    compression: str | None = None


NO_REBALANCE = Layout(rebalance=False)


class Snapshot:
    """A view of a store's tables at one version."""

    def __init__(
        self, spark: SparkSession, folder: Folder, version: int, state: dict[str, Any]
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self._state = state

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value committed with the tables, such as a progress marker."""
        return self._state["notes"].get(name, default)

    def folders(
        self, table: str, partitions: Collection[int | None] | None = None
    ) -> list[str]:
        """List a table's folders, oldest first, optionally filtered by partition."""
        metadata = self._state["tables"].get(table)
        if metadata is None:
            return []
        if partitions is None:
            return list(metadata["folders"])
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        prefixes = tuple(f"{metadata['partition_by']}={value}/" for value in values)
        return [folder for folder in metadata["folders"] if folder.startswith(prefixes)]

    def schema(self, table: str) -> StructType:
        if table not in self._state["tables"]:
            raise LookupError(f"No table {table} in {self.folder.location}")
        return StructType.fromJson(self._state["tables"][table]["schema"])

    def read(self, table: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table or a subset of its folders. Later commits do not affect the result."""
        schema = self.schema(table)
        folders = self.folders(table) if folders is None else folders
        if not folders:
            return empty_frame(self.spark, schema)
        base_path = self.folder.path(table)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{folder}" for folder in folders))
            .select(*schema.names)
        )


class Store(Snapshot):
    """The tables under one location, as of the latest commit when it was opened or written to."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, Folder(spark, location), 0, {"tables": {}, "notes": {}})
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit. Versions are contiguous, so no directory listing is needed."""
        latest_version, step = self.version, 1
        while step:
            if self.folder.exists(_commit_file(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self.version:
            self._state = json.loads(
                self.folder.read_text(_commit_file(latest_version))
            )
            self.version = latest_version

    def unused_folders(self) -> list[str]:
        """List folders that were replaced, or orphaned by runs that failed before committing.

        An operator can delete them once no reader is using an older version.
        """
        unreferenced = []
        for table in self.tables:
            partition_glob = (
                "*=*/" if self._state["tables"][table]["partition_by"] else ""
            )
            referenced = {f"{table}/{folder}" for folder in self.folders(table)}
            for folder in self.folder.matching(f"{table}/{partition_glob}{_WRITE}=*"):
                write_version = int(folder.rpartition("=")[2].partition("-")[0])
                if folder not in referenced and 0 < write_version <= self.version:
                    unreferenced.append(self.folder.path(folder))
        return unreferenced

    def sql_of_newest_commit(self, json_path: str) -> str:
        """Build SQL that reads ``json_path`` as a string from the latest commit at query time."""
        current_manifest = _commit_file(self.version).rpartition("/")[2]
        return f"""(
            SELECT get_json_object(max_by(value, _metadata.file_name), '{json_path}')
            FROM text.`{self.folder.absolute()}/{_COMMITS}/*.json`
            WHERE _metadata.file_name >= '{current_manifest}'
        )"""

    def sql_is_committed(self, table: str) -> str:
        """Build a SQL predicate that limits a scan of a table's folder to the latest commit."""
        column = self._state["tables"][table]["partition_by"]
        partition_sql = (
            f"'{column}=', coalesce(string({column}), '{_NULL_PARTITION}'), '/', "
        )
        folder_sql = f"concat({partition_sql if column else ''}'{_WRITE}=', {_WRITE})"
        committed_sql = self.sql_of_newest_commit(f"$.tables.{table}.folders")
        return f"{folder_sql} IN (SELECT explode(from_json({committed_sql}, 'array<string>')))"

    def leave_schema_file(self, table: str) -> None:
        """Write an empty Parquet file for a table with no folders, so SQL can infer its schema."""
        column = self._state["tables"][table]["partition_by"]
        folder = "/".join([table, *([f"{column}=0"] if column else []), _SCHEMA_FOLDER])
        if not (self.folders(table) or self.folder.exists(f"{folder}/_SUCCESS")):
            empty_df = self.read(table).drop(column or "")
            empty_df.write.mode("append").parquet(self.folder.path(folder))

    def compact(self) -> dict[str, int]:
        """Compact per-batch folders, keeping all rows. Return the merged folder count per table."""
        with self.commit() as commit:
            return {table: commit.merge_folders(table) for table in commit.tables}

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes and commit them atomically if the block exits without an exception."""
        self.refresh()
        version = self.version + 1
        state = copy.deepcopy(self._state)
        yield Commit(self.spark, self.folder, version, state)
        if state != self._state:
            self.folder.publish_text(_commit_file(version), json.dumps(state))
            self.version, self._state = version, state


class Commit(Snapshot):
    """A pending commit that reads its own writes. Threads may write to different tables."""

    def set_note(self, name: str, value: Any) -> None:
        self._state["notes"][name] = value

    def create(
        self, table: str, schema: StructType | str, layout: Layout = NO_REBALANCE
    ) -> None:
        """Create an empty table if it does not exist."""
        if table not in self._state["tables"]:
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._state["tables"][table] = {
                "schema": table_schema.toNullable().jsonValue(),
                "partition_by": layout.partition_by,
                "sort_by": list(layout.sort_by),
                "folders": [],
            }

    def append(
        self, table: str, df: DataFrame, layout: Layout = NO_REBALANCE
    ) -> DataFrame:
        """Append to a table, creating it if needed. Return the new rows, read back from storage."""
        self.create(table, df.schema, layout)
        metadata = self._state["tables"][table]
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        if (
            dict(df.dtypes) != expected_types
            or layout.partition_by != metadata["partition_by"]
        ):
            raise ValueError(
                f"Rows with {df.dtypes} and {layout} do not fit the table {table}"
            )
        new_folders = self._write(table, df, layout)
        metadata["folders"] += new_folders
        return self.read(table, new_folders)

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: Layout = NO_REBALANCE,
        folders: Collection[str] | None = None,
    ) -> DataFrame:
        """Replace a whole table, or only the given folders, with ``df``."""
        if folders is None:
            self._state["tables"].pop(table, None)
        elif folders:
            metadata = self._state["tables"][table]
            replaced = set(folders)
            metadata["folders"] = [
                path for path in metadata["folders"] if path not in replaced
            ]
        return self.append(table, df, layout)

    def replace_all(
        self, tables: Mapping[str, DataFrame], layout: Layout = NO_REBALANCE
    ) -> dict[str, DataFrame]:
        """Replace several whole tables, writing them in parallel."""
        writes = (
            partial(self.replace, name, df, layout) for name, df in tables.items()
        )
        return dict(zip(tables, run_in_parallel(self.spark, writes)))

    def merge_folders(self, table: str) -> int:
        """Compact each multi-folder partition into one folder. Return the merged folder count."""
        metadata = self._state["tables"][table]
        layout = Layout(metadata["partition_by"], tuple(metadata.get("sort_by", ())))
        by_partition = defaultdict(list)
        for folder in self.folders(table):
            by_partition[folder.rpartition("/")[0]].append(folder)
        to_merge = [
            folder
            for group in by_partition.values()
            if len(group) > 1
            for folder in group
        ]
        if to_merge:
            self.replace(table, self.read(table, to_merge), layout, to_merge)
        return len(to_merge)

    def _write(self, table: str, df: DataFrame, layout: Layout) -> list[str]:
        write_id = f"{self.version:08d}-{uuid.uuid4().hex[:12]}"
        leaf_dir = f"{_WRITE}={write_id}"
        partition_col = layout.partition_by
        if partition_col is None:
            if layout.rebalance:
                df = df.hint("rebalance")
            if layout.sort_by:
                df = df.sortWithinPartitions(*layout.sort_by)
            df.write.parquet(
                self.folder.path(f"{table}/{leaf_dir}"), compression=layout.compression
            )
            return [leaf_dir]

        if layout.rebalance:
            df = df.hint("rebalance", partition_col)
        (
            df.withColumn(_WRITE, lit(write_id))
            .sortWithinPartitions(partition_col, _WRITE, *layout.sort_by)
            .write.mode("append")
            .partitionBy(partition_col, _WRITE)
            .parquet(self.folder.path(table), compression=layout.compression)
        )
        new_folders = self.folder.matching(f"{table}/{partition_col}=*/{leaf_dir}")
        return [folder.removeprefix(f"{table}/") for folder in new_folders]


def save_table(
    df: DataFrame, location: str, table: str, layout: Layout = NO_REBALANCE
) -> DataFrame:
    """Replace the contents of a store table with ``df`` and return the saved table."""
    with Store(df.sparkSession, location).commit() as commit:
        return commit.replace(table, df, layout)


def _commit_file(version: int) -> str:
    return f"{_COMMITS}/{version:08d}.json"
