"""Check that each query with reference SQL returns the same rows and types as DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tellerlake.catalog import QUERIES
from tellerlake.runtime import ROWS_PER_TASK
from tests.support import SMALL_TASK_ROWS, assert_matches_sql


def get_reference_sql(query_name: str) -> str | None:
    package = QUERIES[query_name].__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.sql"), query_name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(ROWS_PER_TASK, SMALL_TASK_ROWS)
        assert_matches_sql(
            QUERIES[name](session, data_dirs[tables]),
            get_reference_sql(name),
            data_dirs[tables],
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, request, tables, name):
    comparisons[request.node.name].result()
