"""Tests that repair and compaction preserve data and are idempotent."""

from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tellerlake.plans.loading import compaction, mending, queries
from tellerlake.schemas import TRANSACTIONS, Field, FieldKind
from tellerlake.sources.landing import CatalogedLanding, FolderLanding
from tellerlake.sources.tables import read_table
from tests.support import (
    SMALL_TASK_ROWS,
    at,
    create_dataframe,
    collect_sorted_rows,
    write_tables,
)


def make_landing_transaction(key: str, row_no: int, amount: str | None) -> tuple:
    return key, row_no, "1", "1", "DEPOSIT", amount, None, "COMPLETED", "2024-01-01"


def test_repair_preserves_unparseable_text_and_is_idempotent(spark):
    amounts = ["MDk=", "/w==", "1234", "2.665", "n/a", None, "f/////////8="]
    rows = [
        make_landing_transaction("f", *indexed_amount)
        for indexed_amount in enumerate(amounts)
    ]
    result_df = mending.repair_amounts(
        create_dataframe(spark, "landed_transactions", rows)
    )
    assert collect_sorted_rows(result_df) == [
        (*make_landing_transaction("f", row_no, amount), method, amount == "1234.00")
        for row_no, (amount, method) in enumerate(
            [
                ("123.45", "base64"),
                ("-0.01", "base64"),
                ("1234.00", "number"),
                ("2.66", "number"),
            ]
            + [(amount, "unreadable") for amount in amounts[4:]]
        )
    ]
    repaired_df = result_df.drop("method", "ambiguous")
    assert collect_sorted_rows(
        mending.repair_amounts(repaired_df).select(*repaired_df.columns)
    ) == collect_sorted_rows(repaired_df)


def test_repair_reloads_files_with_only_base64_errors(spark, tmp_path):
    amounts = {"sound": ["1"], "encoded": ["1", "MDk="], "broken": ["MDk=", "n/a"]}
    keys = {name: f"transactions/{name}.parquet" for name in amounts}
    columns = [(name, "string") for name in TRANSACTIONS.columns]
    data_dir = write_tables(
        tmp_path,
        landing_objects=[(key, "tag", 9, at(), columns) for key in keys.values()],
        landed_transactions=[
            make_landing_transaction(keys[name], row_no, amount)
            for name in keys
            for row_no, amount in enumerate(amounts[name])
        ],
    )
    assert collect_sorted_rows(queries.repair_and_reload(spark, data_dir)) == [
        (keys["broken"], "transactions", 2, 1, "bad_rows", 0),
        (keys["encoded"], "transactions", 1, 0, "loaded", 2),
    ]


def test_only_files_with_encoded_amounts_are_rewritten(spark, tmp_path):
    def repair_and_verify(source, target):
        landing = FolderLanding(spark, tmp_path / source)
        decoded_counts = dict(
            collect_sorted_rows(mending.repair_files(landing, tmp_path / target))
        )
        for key, count in decoded_counts.items():
            source_bytes, target_bytes = (
                (tmp_path / directory / key).read_bytes()
                for directory in (source, target)
            )
            assert (source_bytes != target_bytes) == (count > 0)
        return decoded_counts

    def make_amounts_table(amounts):
        return pa.table({"id": map(float, range(len(amounts))), "amount": amounts})

    padding = ["1"] * 70_000
    amounts = {
        "text": ["MDk=", "2.665", "n/a", None, *padding, "/w=="],
        "plain": ["1234"],
    }
    (tmp_path / "in/a b").mkdir(parents=True)
    for name, values in {**amounts, "numbers": [1.5], "flags": [True]}.items():
        pq.write_table(make_amounts_table(values), tmp_path / f"in/a b/{name}.parquet")
    (tmp_path / "in/broken.parquet").write_text("made up to be unreadable")

    decoded_counts = repair_and_verify("in", "out")
    assert (len(decoded_counts), sum(decoded_counts.values())) == (5, 2)
    # Simulate a run that was interrupted before this file was written.
    (tmp_path / "out/a b/text.parquet").unlink()
    assert repair_and_verify("in", "out") == decoded_counts
    expected = make_amounts_table(["123.45", "2.665", "n/a", None, *padding, "-0.01"])
    assert pq.read_table(tmp_path / "out/a b/text.parquet") == expected
    assert repair_and_verify("out", "again") == dict.fromkeys(decoded_counts, 0)


def test_read_typed_handles_schema_drift(spark, tmp_path):
    files = [
        {"id": [1, -1], "amount": [2.675, float("inf")]},
        {"id": [2.9, float("nan")], "amount": [" -1e2 ", "MDk="]},
        {"id": ["3"], "other": [True]},
        {"other": [1]},
    ]
    for index, columns in enumerate(files):
        pq.write_table(pa.table(columns), tmp_path / f"{index}.parquet")
    fields = [Field("id", FieldKind.ID), Field("amount", FieldKind.MONEY)]
    assert collect_sorted_rows(
        mending.read_typed(FolderLanding(spark, tmp_path), fields)
    ) == [
        *[(None, None)] * 3,
        (1, Decimal("2.68")),
        (2, -100),
        (3, None),
    ]

    (tmp_path / "4.parquet").write_text("made up to be unreadable")
    with pytest.raises(Exception, match="Not a Parquet file: 4.parquet"):
        mending.read_typed(FolderLanding(spark, tmp_path), fields).collect()


def test_landing_compaction_preserves_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    landing_tables = CatalogedLanding.read(spark, awkward_dir).tables
    compaction.compact_landing(landing_tables, tmp_path)
    report_df = compaction.compact_landing(landing_tables, tmp_path)

    row_counts, file_counts = Counter(), Counter()
    for name, df in landing_tables.items():
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}").drop("date")
        ) == collect_sorted_rows(df)
        for key, count in Counter(row[0] for row in collect_sorted_rows(df)).items():
            date = key.partition("/date=")[2].partition("/")[0]
            partition = name, date if date.startswith("2024-") else "unknown"
            row_counts[partition] += count
            file_counts[partition] += 1
    assert collect_sorted_rows(report_df) == sorted(
        (*partition, file_counts[partition], row_counts[partition], 1)
        for partition in row_counts
    )
    assert (tmp_path / "accounts" / "date=unknown").is_dir()


def test_compaction_overwrites_only_affected_partitions_and_archives_old_files(
    spark, tmp_path
):
    def compact(*rows):
        landing_df = spark.createDataFrame(rows, "object_key string, row_no bigint")
        compaction.compact_landing({"t": landing_df}, tmp_path)

    first_key = "t/date=2024-01-01/a"
    second_key = "t/date=2024-01-02/a"
    compact((first_key, 0), (second_key, 0))
    compact((second_key, 1))
    assert collect_sorted_rows(pq.read_table(tmp_path / "t").drop_columns("date")) == [
        (first_key, 0),
        (second_key, 1),
    ]
    assert len(list(tmp_path.glob("_earlier/*/t/date=2024-01-02/*.parquet"))) == 1


def test_large_date_partition_is_split_into_multiple_files(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "'t/date=2024-01-01/a' AS object_key", "id AS row_no"
    )
    report_df = compaction.compact_landing({"t": df}, tmp_path, rows_per_file=2_000)
    [(_, _, source_file_count, row_count, files_written)] = collect_sorted_rows(
        report_df
    )
    assert (source_file_count, row_count) == (1, 20_000)
    assert 1 < files_written <= 20


def test_transaction_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    transactions_df = read_table(spark, awkward_dir, "bank_transactions")
    table_path = f"{tmp_path}/transactions"
    compaction.compact_transactions(transactions_df, tmp_path)
    rerun_report_df = compaction.compact_transactions(
        spark.read.parquet(table_path), tmp_path
    )
    assert rerun_report_df.filter("rows_before <> rows_after").isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(table_path).drop("txn_month")
    ) == collect_sorted_rows(transactions_df.distinct())

    sort_columns = ["account_id", "created_at", "id"]
    for path in tmp_path.glob("transactions/txn_month=*/*.parquet"):
        arrow_table = pq.ParquetFile(path).read(sort_columns)
        assert arrow_table == arrow_table.sort_by(
            [(column, "ascending") for column in sort_columns]
        )


def test_compaction_parallelism_scales_with_table_size(spark, tmp_path, small_tasks):
    ids = range(40 * SMALL_TASK_ROWS)
    rows = [
        (id, 1, "FEE", Decimal(1), None, "FAILED", at(), 1) for id in [*ids, *ids[:5]]
    ]
    report_df = compaction.compact_transactions(
        create_dataframe(spark, "bank_transactions", rows), tmp_path
    )
    assert collect_sorted_rows(report_df) == [
        (202401, len(rows), len(ids), len(ids), len(ids))
    ]
    files = tmp_path.glob("transactions/txn_month=*/*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) <= 2 * SMALL_TASK_ROWS
