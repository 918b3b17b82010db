import pytest

from shelflake.errors import NoInputError
from shelflake.queries import discover_queries
from tests.expectations import EXACT_QUERIES, assert_query_matches_reference
from tests.odd_rows import generate_edge_case_tables
from tests.support import STOREFRONTS, side_by_side, write_tables

# Query results must not depend on the session time zone or on broadcast joins.
ADVERSARIAL_CONF = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), storefronts=STOREFRONTS)


@pytest.fixture(scope="module")
def odd_rows_matched(request, spark, odd_dir):
    def compare_with_reference(session, name):
        return assert_query_matches_reference(session, odd_dir, name)

    with side_by_side(
        request, spark, compare_with_reference, ADVERSARIAL_CONF
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, empty_dir):
    with side_by_side(
        request,
        spark,
        lambda session, name: discover_queries()[name](session, empty_dir).collect(),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_implementation(odd_rows_matched, name):
    assert odd_rows_matched[name].result() > 0


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name != "raw_zone_landing"]
)
def test_query_returns_no_rows_on_empty_input(rows_from_nothing, name):
    assert rows_from_nothing[name].result() == []


def test_raw_zone_landing_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(NoInputError):
        discover_queries()["raw_zone_landing"](spark, empty_dir)
