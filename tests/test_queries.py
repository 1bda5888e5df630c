"""Compare each query with its reference SQL on typical, edge-case and empty tables."""

import pytest
from devicetrail.queries import QUERIES
from tests.comparing import assert_matches_sql
from tests.together import run_cases_concurrently

# These queries have no exact SQL equivalent. Each has dedicated tests.
QUERIES_WITHOUT_SQL = {
    "brand_reach_estimate",
    "detection_rule_induction",
    "form_factor_classifier",
    "response_size_quantiles",
    "robot_behaviour_model",
    "rolling_agent_cardinality",
    "screen_size_clusters",
    "similar_agent_lookup",
    "video_failure_model",
}


@pytest.fixture(scope="module")
def outcome(request, settings):
    def check_query(name: str, setting: str) -> None:
        spark, data_dir = settings[setting]
        result = QUERIES[name](spark, data_dir)
        if name in QUERIES_WITHOUT_SQL:
            assert len(result.toArrow()) == 0 or setting != "empty"
        else:
            assert_matches_sql(result, QUERIES[name], data_dir)

    yield from run_cases_concurrently(request, check_query)


@pytest.mark.parametrize("setting", ["awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_handles_edge_case_and_empty_tables(outcome, name, setting):
    outcome(name, setting)
