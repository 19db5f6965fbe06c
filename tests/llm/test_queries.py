"""Test the corpus queries against reference SQL, on empty tables, and through the CLI."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tellerlake.llm import __main__ as command
from tellerlake.llm import sql
from tests.llm.support import SCHEMAS, write_corpus
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("name", ["benchmark_contamination", "repeated_passages"])
def test_query_matches_reference_sql(spark, larger_dir, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{larger_dir}/{table}.parquet'"
        )
    expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    actual = command.JOBS[name](spark, larger_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(max_workers=5) as pool:
        results = pool.map(
            lambda job: job(spark, data_dir).collect(), command.JOBS.values()
        )
    assert list(results) == [[]] * 10


@pytest.mark.parametrize("name", ["benchmark_contamination", "balanced_shards"])
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, name
):
    command.JOBS[name](spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_cli_writes_query_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(["balanced_shards", sample_dir, str(tmp_path / "shards")])
    assert "slot" in spark.read.parquet(str(tmp_path / "shards")).columns
