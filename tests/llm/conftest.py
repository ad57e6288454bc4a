import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def odd_documents(spark):
    """Edge cases: nulls in every column, empty and huge texts, a duplicate row and conflicting columns."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])
