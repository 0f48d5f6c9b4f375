"""Check that each query with a plain SQL equivalent returns the same columns, types and rows."""

import pytest

from rollbook import plain_sql
from tests.compare import assert_matches_sql
from tests.tables import QUERIES, write_tables
from tests.together import submit_selected_cases

QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.names()]
DATASETS = ["sample", "tangle", "empty"]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    folders = {dataset: request.getfixturevalue(dataset) for dataset in DATASETS}

    def compare_with_sql(data, name):
        result_df = QUERIES[name](spark, folders[data])
        assert_matches_sql(result_df, folders[data], plain_sql.statement(name))

    yield from submit_selected_cases(request, compare_with_sql)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", DATASETS)
def test_query_matches_reference_sql(comparisons, request, data, name):
    comparisons[request.node.nodeid].result()
