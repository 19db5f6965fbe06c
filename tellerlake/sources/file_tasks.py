"""Executor-side functions that list, hash, read and copy external Parquet files.

Each function maps Arrow batches of file names to Arrow batches of results. The module imports
nothing from this package, so that it can be serialized with the tasks.
"""

from __future__ import annotations

import hashlib
import shutil
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

_READ_ERRORS = (pa.ArrowInvalid, OSError)
_UNFINISHED_WRITES = "_temporary"
_BYTES_AT_ONCE = 2**20
_NAMES_AT_ONCE = 10_000
_PARTS_AT_ONCE = 500

ENTRY = pa.schema(
    {
        "object_key": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ms": pa.int64(),
    }
)
FOOTER = pa.schema(
    {
        "object_key": pa.string(),
        "unreadable": pa.bool_(),
        "file_columns": pa.list_(
            pa.struct({"column_name": pa.string(), "column_type": pa.string()})
        ),
        "group_starts": pa.list_(pa.int64()),
        "stored_rows": pa.int64(),
    }
)
COPIED = pa.schema({"object_key": pa.string(), "edited_rows": pa.int64()})


class _FileChunk(NamedTuple):
    """Consecutive rows of one file, starting at ``row_no``."""

    object_key: str
    row_no: int
    rows: pa.RecordBatch


def list_folders(
    root: str, recursive: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Expand folder entries into their contents, one at a time, and pass file entries through."""
    filesystem, base_path = _open(root)

    def list_entries(path: str) -> Iterator[dict]:
        for info in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            if info.base_name == _UNFINISHED_WRITES:
                continue
            if recursive and not info.is_file:
                yield from list_entries(info.path)
                continue
            key = info.path[len(base_path) + 1 :]
            modified_ms = (info.mtime_ns or 0) // 1_000_000
            yield dict(
                zip(ENTRY.names, (key, not info.is_file, info.size, modified_ms))
            )

    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(ENTRY)
        for folder in batch.filter(batch["is_folder"])["object_key"].to_pylist():
            yield from _to_record_batches(
                list_entries(f"{base_path}/{folder}".rstrip("/")), ENTRY
            )


def tag_by_content(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add each file's MD5 checksum as ``etag``, or null for non-Parquet and missing files."""
    filesystem, base_path = _open(root)

    def compute_etag(key: str) -> str | None:
        if not key.lower().endswith(".parquet"):
            return None
        digest = hashlib.md5(usedforsecurity=False)
        try:
            with filesystem.open_input_file(f"{base_path}/{key}") as stream:
                while chunk := stream.read(_BYTES_AT_ONCE):
                    digest.update(chunk)
        except FileNotFoundError:
            return None
        return digest.hexdigest()

    for batch in batches:
        etags = map(compute_etag, batch["object_key"].to_pylist())
        yield batch.append_column("etag", pa.array(etags, pa.string()))


def read_footers(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Read each file's schema, row count and row group start indexes from its Parquet footer."""
    filesystem, base_path = _open(root)

    def read_footer(key: str) -> dict:
        try:
            with filesystem.open_input_file(f"{base_path}/{key}") as stream:
                file = pq.ParquetFile(stream)
                row_groups = range(file.num_row_groups)
                row_counts = [
                    file.metadata.row_group(group).num_rows for group in row_groups
                ]
                columns = [(field.name, str(field.type)) for field in file.schema_arrow]
        except _READ_ERRORS:
            return {"object_key": key, "unreadable": True}
        *group_starts, total_rows = accumulate(row_counts, initial=0)
        return dict(zip(FOOTER.names, (key, False, columns, group_starts, total_rows)))

    for batch in batches:
        keys = batch["object_key"].to_pylist()
        yield pa.RecordBatch.from_pylist([read_footer(key) for key in keys], FOOTER)


def read_row_groups(
    root: str, columns: Mapping[str, bool], strict: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Read the given row groups, casting values to strings and filling missing columns with null.

    ``columns`` maps each name to whether it is an ID column. Unless ``strict``, a corrupt row group
    is silently truncated, so the caller must validate the row count against the footer.
    """
    filesystem, base_path = _open(root)

    def read(object_key: str, row_group: int, row_no: int) -> Iterator[_FileChunk]:
        with filesystem.open_input_file(f"{base_path}/{object_key}") as stream:
            file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
            file_columns = file.schema_arrow.names
            selected_columns = [name for name in columns if name in file_columns]
            for rows in file.iter_batches(
                row_groups=[row_group], columns=selected_columns, use_threads=False
            ):
                yield _FileChunk(object_key, row_no, rows)
                row_no += len(rows)

    def iter_chunks() -> Iterator[_FileChunk]:
        for group in (group for batch in batches for group in batch.to_pylist()):
            try:
                yield from (
                    chunk._replace(rows=to_strings(chunk.rows))
                    for chunk in read(**group)
                )
            except _READ_ERRORS as error:
                if strict:
                    raise OSError(f"Cannot read {group['object_key']}") from error

    def to_strings(rows: pa.RecordBatch) -> pa.RecordBatch:
        arrays = dict(zip(rows.schema.names, rows.columns))
        nulls = pa.nulls(len(rows), pa.string())
        values = [
            _as_text(arrays.get(name, nulls), is_id) for name, is_id in columns.items()
        ]
        return pa.RecordBatch.from_arrays(values, schema=schema)

    # Buffer chunks: landing files are so small that reading one is cheaper than passing a batch
    # to Spark.
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    buffer = []
    buffered_bytes = 0
    for chunk in iter_chunks():
        buffer.append(chunk)
        buffered_bytes += chunk.rows.get_total_buffer_size()
        if buffered_bytes >= _BYTES_AT_ONCE or len(buffer) >= _PARTS_AT_ONCE:
            yield _with_lineage(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _with_lineage(buffer)


def copy_files(
    root: str, target: str, column: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Copy files to ``target``, applying edits to ``column``.

    Each file needs one input row with a null ``row_no``, then its edits sorted by ``row_no``.
    """
    (src_fs, src_base), (dst_fs, dst_base) = _open(root), _open(target)

    def copy_file(key: str, edits: Iterator[dict]) -> int:
        folder, _, name = f"{dst_base}/{key}".rpartition("/")
        if dst_fs.get_file_info(f"{folder}/{name}").is_file:
            return sum(1 for _ in edits)
        dst_fs.create_dir(folder)
        tmp = f"{folder}/.{uuid.uuid4().hex}.draft"
        first_edit = next(edits, None)
        edit_count = 0
        with src_fs.open_input_file(
            f"{src_base}/{key}"
        ) as src, dst_fs.open_output_stream(tmp) as dst:
            if first_edit is None:
                shutil.copyfileobj(src, dst, _BYTES_AT_ONCE)
            else:
                edit_count = _write_edited(src, dst, column, chain([first_edit], edits))
        dst_fs.move(tmp, f"{folder}/{name}")
        return edit_count

    def copy_all() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, file_rows in groupby(rows, itemgetter("object_key")):
            edits = (row for row in file_rows if row["row_no"] is not None)
            yield {"object_key": key, "edited_rows": copy_file(key, edits)}

    return _to_record_batches(copy_all(), COPIED)


def _write_edited(
    src: pa.NativeFile, dst: pa.NativeFile, name: str, edits: Iterator[dict]
) -> int:
    """Copy and edit a Parquet file in batches, preserving its schema. Return the edit count."""
    file = pq.ParquetFile(src, coerce_int96_timestamp_unit="us")
    schema = file.schema_arrow
    edit = next(edits)
    row_offset = 0
    edit_count = 0
    col_index = schema.get_field_index(name)
    with pq.ParquetWriter(dst, schema) as writer:
        for batch in file.iter_batches():
            values = batch[name].to_pylist()
            while edit and edit["row_no"] < row_offset + len(batch):
                values[edit["row_no"] - row_offset] = edit["value"]
                edit, edit_count = next(edits, None), edit_count + 1
            edited_column = pa.array(values, schema.field(col_index).type)
            writer.write_batch(
                batch.set_column(col_index, schema.field(col_index), edited_column)
            )
            row_offset += len(batch)
    return edit_count


def _with_lineage(chunks: list[_FileChunk]) -> pa.RecordBatch:
    keys, start_rows, batches = zip(*chunks)
    row_counts = np.array([len(batch) for batch in batches])
    chunk_indices = np.repeat(np.arange(len(chunks)), row_counts)
    row_offsets = np.array(start_rows, np.int64) - (np.cumsum(row_counts) - row_counts)
    columns = {
        "object_key": pa.array(keys, pa.string()).take(chunk_indices),
        "row_no": np.arange(len(chunk_indices)) + row_offsets[chunk_indices],
        "values": pa.concat_batches(batches).to_struct_array(),
    }
    return pa.record_batch(columns)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(rows, _NAMES_AT_ONCE)
    )


def _open(root: str) -> tuple[fs.FileSystem, str]:
    filesystem, base_path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return filesystem, base_path.rstrip("/")


def _as_text(values: pa.Array, is_id: bool) -> pa.Array:
    """Cast an array to strings. Floats use their shortest decimal form, and NaN becomes null."""
    if pa.types.is_string(values.type):
        return values
    if pa.types.is_floating(values.type):
        strings = pc.if_else(pc.is_nan(values), None, values.cast(pa.string()))
        if not is_id:
            return strings
        # Cast via int64: the shortest form of a very large ID would zero out its trailing digits.
        int_strings = values.cast(pa.int64(), safe=False).cast(pa.string())
        return pc.if_else(pc.less(pc.abs(values), 2.0**63), int_strings, strings)
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp(values.type.unit))
    try:
        return values.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(
            [None if v is None else str(v) for v in values.to_pylist()], pa.string()
        )
