"""Check the main queries' physical plans for pruned scans, few shuffles and no repeated parsing."""

import re

import pytest

from devicetrail.queries import QUERIES


@pytest.fixture(scope="module")
def final_plan(spark, data_dir):
    def get_final_plan(name: str) -> str:
        result = QUERIES[name](spark, data_dir)
        result.collect()
        return strip_initial_plans(
            result._jdf.queryExecution().executedPlan().toString()
        )

    return get_final_plan


def strip_initial_plans(plan: str) -> str:
    final_lines, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        final_lines.append(line)
    return "\n".join(final_lines)


@pytest.mark.parametrize(
    ("name", "parser", "inputs"),
    [
        ("open_event_fields", "from_json(", 2),
        ("access_log_typed_parse", "regexp_replace(", 1),
        ("forensic_request_headers", "split(", 1),
        ("normalized_headers", "array_distinct(", 1),
        ("lookup_by_headers", "filter(headers", 1),
    ],
)
def test_each_input_is_parsed_once_in_the_jvm_and_not_shuffled(
    final_plan, name, parser, inputs
):
    plan = final_plan(name)
    assert plan.count(parser) == inputs
    assert not re.search(r"\bExchange|Python|InArrow", plan)


@pytest.mark.parametrize(
    "name", ["requests_per_brand", "video_failure_by_device", "heavy_hitter_agents"]
)
def test_grand_totals_use_a_single_scan(final_plan, name):
    plan = final_plan(name)
    assert len(re.findall(r"FileScan .*(event_messages|video_events)", plan)) == 1
    assert not re.search("NestedLoop|Cartesian|Window", plan)


def test_reports_use_column_pruning_and_predicate_pushdown(final_plan):
    (scan,) = re.findall(r"FileScan .*video_events.*", final_plan("daily_top_brands"))
    columns = re.findall(r"(\w+)#", scan.partition("]")[0])
    assert columns == [
        "event_time",
        "user_agent",
        "x_operamini_phone_ua",
        "x_ucbrowser_device_ua",
    ]
    assert "PushedFilters: [IsNotNull(event_time)]" in scan


@pytest.mark.parametrize(
    "name",
    [
        "top_paths_by_form_factor",
        "typed_capabilities_by_user_agent",
        "lookup_as_of_arrival",
    ],
)
def test_ranking_and_deduplication_apply_group_limit_before_shuffle(final_plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(name))
