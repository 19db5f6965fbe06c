"""Tests for reading many small landing files in a single task."""

import pyarrow as pa
import pyarrow.parquet as pq

from tellerlake.sources.file_tasks import read_row_groups


def test_small_files_with_mixed_schemas_are_read_as_one_batch(tmp_path):
    row_groups = [{"object_key": "gone", "row_group": 0, "row_no": 0}]
    expected = []
    for file_index, data_type in enumerate(
        [pa.string(), pa.int32(), pa.float64()] * 10
    ):
        key, ids = f"{file_index}.parquet", range(file_index, 2 * file_index + 1)
        pq.write_table(pa.table({"id": pa.array(ids).cast(data_type)}), tmp_path / key)
        row_groups.append({"object_key": key, "row_group": 0, "row_no": 7})
        expected += [
            (key, row_no, {"id": str(id), "lsn": None})
            for row_no, id in enumerate(ids, 7)
        ]
    input_batches = [pa.RecordBatch.from_pylist(row_groups)]
    (batch,) = read_row_groups(
        tmp_path.as_uri(), {"id": True, "lsn": True}, False, input_batches
    )
    assert [tuple(row.values()) for row in batch.to_pylist()] == expected
