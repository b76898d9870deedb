"""Tests that every query with an exact result matches its reference SQL on the sample tables."""

import pytest

from spotgauge.plans.catalog import QUERIES
from tests.background import side_by_side
from tests.compare import assert_same_rows, get_reference_sql, run_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with side_by_side(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(results, data_dir, name):
    result = results[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(get_reference_sql(name), data_dir))
