"""Compare each query with its independent reference SQL on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.samples import (
    CLUSTER_LIKE_CONF,
    generate_edge_case_tables,
    settings,
    write_tables,
)
from tillworks.queries import all_queries, equivalent_sql

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def answers(request, spark, data_dir, tmp_path_factory):
    """Run the selected queries concurrently and yield the input folder and a future per query."""
    dataset = request.param
    if dataset == "ordinary":
        folder = str(data_dir / "sf0.01")
    else:
        table_rows = generate_edge_case_tables() if dataset == "awkward" else {}
        folder = write_tables(tmp_path_factory.mktemp(dataset), table_rows, files=3)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with settings(
        spark, CLUSTER_LIKE_CONF if dataset == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield folder, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_without_expensive_operators(answers, name):
    folder, futures = answers
    actual, plan = futures[name].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if sql := equivalent_sql(QUERIES[name]):
        assert_matches_sql(actual, sql, folder)
