"""Check that every query with a SQL definition matches DuckDB's result for that SQL.

The checks run on the sample archive, on edge-case lines using the plans for large tables, and on
an empty archive, where queries without a SQL definition must return no rows.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyline.definitions import list_defined_queries, get_sql_definition
from tallyline.queries.registry import QUERIES
from tallyline.sources.archive import UNROUTED_TABLE
from tallyline.sources.layouts import INPUTS
from tests.support import physical_plan

UNSCALABLE_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def assert_matches_definition(name, archive):
    result_df = QUERIES[name](archive.spark, archive.folder)
    assert [node for node in UNSCALABLE_NODES if node in physical_plan(result_df)] == []
    with duckdb.connect() as conn:
        for table in [UNROUTED_TABLE, *(layout.table for layout in INPUTS)]:
            conn.read_parquet(archive.path(table)).create_view(table)
        expected = sort_table(conn.sql(get_sql_definition(name)).to_arrow_table())
    actual = sort_table(result_df.toArrow())

    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for column in actual.column_names:
        actual_col = actual[column]
        expected_col = expected[column]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, column
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=column
            )
        elif pa.types.is_timestamp(actual_col.type):
            assert actual_col.cast(pa.int64()).equals(
                expected_col.cast(pa.int64())
            ), column
        else:
            assert actual_col.type == expected_col.type, column
            assert actual_col.to_pylist() == expected_col.to_pylist(), column
    return actual


def sort_table(table: pa.Table) -> pa.Table:
    exclusions = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        field.name
        for field in table.schema
        if not any(is_excluded(field.type) for is_excluded in exclusions)
    ]
    return table.sort_by([(key, "ascending") for key in sort_keys])


def check(name, archive, is_empty):
    if name in list_defined_queries():
        assert assert_matches_definition(name, archive).num_rows > 0 or is_empty
    else:
        assert QUERIES[name](archive.spark, archive.folder).collect() == []


@pytest.fixture(scope="module")
def checks(request):
    """Yield a future per selected case, using a thread pool because each case mostly waits."""
    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    archives = {
        case["archive"]: request.getfixturevalue(case["archive"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (archive, name): pool.submit(check, name, archives[archive], archive == "empty")
        for archive, name in (case.values() for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "archive, name",
    [*product(["sample", "odd"], list_defined_queries()), *product(["empty"], QUERIES)],
)
def test_query(checks, archive, name):
    checks[archive, name].result()
