import pytest

from tests.expectations import EXACT_QUERIES, assert_query_matches_reference
from tests.support import side_by_side


@pytest.fixture(scope="module")
def rows_matched(request, spark, sample_dir):
    with side_by_side(
        request,
        spark,
        lambda session, name: assert_query_matches_reference(session, sample_dir, name),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_implementation(rows_matched, name):
    assert rows_matched[name].result() > 0
