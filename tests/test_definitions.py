"""Test each query on sample, edge-case and empty tables, against its DuckDB SQL if defined."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from rxshelf.registry import all_queries
from tests.support import LOW_THRESHOLD_CONF, physical_plan, settings

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run the selected queries on one dataset, concurrently to save time."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run_query(query):
        result_df = query(spark, input_dir)
        return result_df.toArrow(), physical_plan(result_df)

    with settings(spark, LOW_THRESHOLD_CONF if request.param == "awkward" else {}):
        with ThreadPoolExecutor(6) as pool:
            selected = [
                case["query"] for case in cases if case["runs"] == request.param
            ]
            futures = {query: pool.submit(run_query, query) for query in selected}
    return request.param, input_dir, futures


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []
