"""Tests that each query with a reference SQL statement returns exactly the same result as the SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lockstep.queries import statements
from lockstep.queries.catalog import get_query_registry
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each leaves cores idle on small tables."""

    def compare(name, folder):
        result_df = get_query_registry()[name](spark.newSession(), folder)
        assert_matches_sql(result_df, folder, statements.load_statement(name))

    # The first foreachBatch call initializes callbacks and is not thread-safe, so make it up front.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", statements.names())
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
