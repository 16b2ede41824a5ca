"""Compare named queries with their reference SQL on sample, edge-case and empty tables, and check that plans scale."""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.plans import named_queries
from basketloom.sources.tables import TABLE_SCHEMAS, Tables
from basketloom.streaming.traffic import RequestSessions
from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tests.limits import lowered_size_limits
from tests.plan_watch import only_scalable_plans

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# The tables that each helper of `Tables` reads.
TABLES_BY_VIEW = {
    "feed_lines(": ["txn_lines"],
    ".pairs()": ["pair_lines"],
    "user_vectors()": ["user_factor_lines"],
    "item_vectors()": ["item_factor_lines"],
    ".model()": ["user_factor_lines", "item_factor_lines"],
    "{side}_factor_lines": ["user_factor_lines", "item_factor_lines"],
    ".requests()": ["request_lines"],
    "_request_folder(": ["request_lines"],
} | {f'"{table}"': [table] for table in TABLE_SCHEMAS}
TABLES_BY_QUERY = {
    name: sorted(
        {
            table
            for text, tables in TABLES_BY_VIEW.items()
            if text in inspect.getsource(query)
            for table in tables
        }
    )
    for name, query in QUERIES.items()
}
EMPTY_INPUT_CASES = [
    (name, table)
    for name, tables in TABLES_BY_QUERY.items()
    if len(tables) > 1
    for table in tables
]


def run_selected_queries(
    request, spark, get_input_dir: Callable[..., str]
) -> dict[tuple, Future]:
    """Run the query of each selected test that uses the calling fixture. Queries are small, so they run concurrently."""

    def run_query(name: str, *case_args: str) -> pa.Table:
        return QUERIES[name](spark, get_input_dir(*case_args)).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with only_scalable_plans(spark), ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(run_query, *case)
            for case in (tuple(test.callspec.params.values()) for test in tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_queries(request, spark, lambda: sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with lowered_size_limits(spark):
        return run_selected_queries(request, spark, lambda: awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, lambda: empty_dir)


@pytest.fixture(scope="module")
def lacking(tmp_path_factory) -> dict[str, str]:
    """Map each table name to a directory of edge-case tables in which that table is empty."""
    rows = made_up.make_skewed_tables()
    return {
        table: made_up.write_tables(
            tmp_path_factory.mktemp("lacking"), rows | {table: []}
        )
        for table in rows
    }


@pytest.fixture(scope="module")
def on_lacking(request, spark, lacking):
    return run_selected_queries(request, spark, lacking.get)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_sample_tables(on_sample, sample_dir, name):
    expected = run_sql(sample_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(on_sample[name,].result(), expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_edge_case_tables_on_large_table_code_paths(on_awkward, awkward_dir, name):
    expected = run_sql(awkward_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(on_awkward[name,].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_empty, empty_dir, name):
    if name in SQL_STATEMENTS:
        assert_same_rows(
            on_empty[name,].result(), run_sql(empty_dir, SQL_STATEMENTS[name])
        )
    else:
        assert on_empty[name,].result().num_rows == (
            6 if name == "tune_factor_model" else 0
        )


@pytest.mark.parametrize("name, table", EMPTY_INPUT_CASES)
def test_one_input_empty(on_lacking, lacking, name, table):
    future = on_lacking[name, table]
    if name in SQL_STATEMENTS:
        assert_same_rows(future.result(), run_sql(lacking[table], SQL_STATEMENTS[name]))
    elif name == "generate_transactions_job" and table != "shoppers":
        assert "to draw from" in str(future.exception())
    else:
        assert future.exception() is None


def test_plan_check_detects_unscalable_plans_in_jobs_and_streams(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    with pytest.raises(
        AssertionError, match="BroadcastNestedLoopJoin"
    ), only_scalable_plans(spark):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    with pytest.raises(AssertionError, match="BatchEvalPython"), only_scalable_plans(
        spark
    ):
        lines = tables.as_stream("request_lines").withColumn(
            "line", F.udf(lambda line: line, useArrow=False)("line")
        )
        RequestSessions(spark, str(tmp_path)).catch_up(lines)
