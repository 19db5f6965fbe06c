"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import base64
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.capture.envelopes import BINARY_DECIMAL
from tellerlake.schemas import FILE_COLUMNS_TYPE, MONEY, TABLE_SCHEMAS
from tellerlake.sources.folders import Folder
from tellerlake.sources.store import Snapshot

START = datetime(2024, 1, 1, tzinfo=UTC)

# At this task size, a few dozen rows are enough to make a hot key.
SMALL_TASK_ROWS = 24

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
    "file_columns": pa.list_(
        pa.struct({"column_name": pa.string(), "column_type": pa.string()})
    ),
}


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    column_defs = (
        TABLE_SCHEMAS[table_name].replace(FILE_COLUMNS_TYPE, "file_columns").split(", ")
    )
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in map(str.split, column_defs)}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_stream_file(source_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Atomically add a Parquet file for the named table to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), source_dir / "_unfinished")
    (source_dir / "_unfinished").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )
    return str(source_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = _ARROW_TYPES["timestamp"]
    types = (
        utc_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = cast_timestamps_to_utc(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = cast_timestamps_to_utc(result.toArrow())
    expected = cast_timestamps_to_utc(connect(data_dir).sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n\ninstead of\n\n{expected.schema}"
    actual_rows = Counter(collect_sorted_rows(actual))
    expected_rows = Counter(collect_sorted_rows(expected))
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:5]}; missing: {list(expected_rows - actual_rows)[:5]}"


@contextmanager
def stopping_before_commit(location: str | Path = "") -> Iterator[None]:
    """Inject a failure between the data write and its commit, and assert that the block raises."""
    original_publish = Folder.publish_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.location.startswith(str(location)) and "write=" in text:
            raise OSError("stopped for the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", fail_on_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def folders_read() -> Iterator[set[str]]:
    """Record the table folders read through ``Snapshot.read`` within the block."""
    original_read = Snapshot.read
    accessed_folders = set()

    def record_read(tables: Snapshot, table: str, folders=None) -> DataFrame:
        accessed_folders.update(tables.folders(table) if folders is None else folders)
        return original_read(tables, table, folders)

    with mock.patch.object(Snapshot, "read", record_read):
        yield accessed_folders


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter[str]]:
    """Yield the block's shuffle write metrics (``rows`` and ``bytes``), populated on exit."""
    sc = spark.sparkContext
    metrics = Counter()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage for job in jobs for stage in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )


class RawJson(str):
    """JSON text to embed verbatim, for example to preserve a number's full precision."""


def to_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{to_json(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_json, value)) + "]"
    return str(value) if isinstance(value, (RawJson, Decimal)) else json.dumps(value)


def encode_integer(value: int) -> str:
    raw = value.to_bytes(value.bit_length() // 8 + 1, "big", signed=True)
    return base64.b64encode(raw).decode()


def make_binary_decimal_schema(
    column: str, scale: str | None, usual_layout: bool = True
) -> dict:
    """Build a CDC message schema that declares a column as a binary-encoded decimal."""
    decimal_field = {"type": "bytes", "name": BINARY_DECIMAL, "field": column}
    if scale is not None:
        decimal_field["parameters"] = {"scale": scale}
    if not usual_layout:
        return {"fields": [{"field": "after", "fields": [decimal_field]}]}
    other_fields = [{"type": "string", "field": name} for name in "abc"]
    return {
        "fields": [
            {"field": "before"},
            {"field": "after", "fields": [*other_fields, decimal_field]},
        ]
    }


def envelope(op: object, lsn: object, row: object, tx_id: object = 1) -> dict:
    before, after = (row, None) if op == "d" else (None, row)
    return {
        "op": op,
        "before": before,
        "after": after,
        "source": {"lsn": lsn, "txId": tx_id},
    }


def make_cdc_message(
    table: str, offset: int, value: object, received_at: datetime = START
) -> tuple:
    body = (
        value if value is None or isinstance(value, bytes) else to_json(value).encode()
    )
    return f"core.public.{table}", 0, offset, None, body, received_at


def make_customer_row(id: int, **overrides: object) -> dict:
    defaults = {"first_name": "Ana", "last_name": "Diaz", "email": f"{id}@example.com"}
    return {"id": id, **defaults, "created_at": "2024-01-01T00:00:00Z", **overrides}


def make_account_row(id: int, **overrides: object) -> dict:
    defaults = {
        "customer_id": 1,
        "account_type": "CHECKING",
        "balance": 10,
        "currency": "USD",
    }
    return {"id": id, **defaults, "created_at": "2024-01-01T00:00:00Z", **overrides}


def make_transaction_row(id: int, **overrides: object) -> dict:
    defaults = {
        "account_id": 1,
        "txn_type": "DEPOSIT",
        "amount": 5,
        "related_account_id": None,
    }
    defaults |= {"status": "COMPLETED", "created_at": "2024-01-01T00:00:00Z"}
    return {"id": id, **defaults, **overrides}
