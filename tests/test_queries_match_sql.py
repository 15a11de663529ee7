"""Compare every query that has an exact result against independent reference SQL."""

import pytest

from puzzleshelf.queries import discover_queries, has_reference_sql, load_reference_sql
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import assert_matches_sql, executed_plan

QUERIES = {
    name: query for name, query in discover_queries().items() if has_reference_sql(name)
}
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def comparisons(run_cases, data_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    dataset_dirs = {"sample": data_dir, "awkward": str(edge_case_dir)}

    def check_query(spark, name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, dataset_dirs[tables])
        assert_matches_sql(result_df, dataset_dirs[tables], load_reference_sql(name))
        plan = executed_plan(result_df)
        assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]

    return run_cases(check_query)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(comparisons, request, name, tables):
    comparisons[request.node.name].result()
