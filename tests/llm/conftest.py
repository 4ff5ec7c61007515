import pytest

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture
def odd(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def empty(spark):
    return documents(spark, [])
