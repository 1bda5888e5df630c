"""Example-based tests for device lookups, error policies and attribute enrichment."""

import pytest
from pyspark.sql.functions import lit

from devicetrail.functions.capabilities import FLAG_CAPABILITIES, GENERIC_DEVICE
from devicetrail.functions.headers import HEADER_LIST_TYPE
from devicetrail.operators.attributes import HeaderSource, enrich_attributes
from devicetrail.operators.lookup import (
    ALL_CAPABILITIES,
    SUMMARY_CAPABILITIES,
    add_device_summary,
    filter_device_class,
    lookup_headers,
    lookup_user_agent,
    select_capabilities,
)
from devicetrail.operators.policies import LookupFailedError, apply_error_policy
from devicetrail.sources.streams import stream_parquet
from tests import samples
from tests.samples import (
    BROKEN_AGENT,
    PHONE_AGENT,
    PHONE_CAPABILITIES,
    TABLET_AGENT,
    UNKNOWN_AGENT,
    make_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def requests(spark):
    agents = [PHONE_AGENT, TABLET_AGENT, BROKEN_AGENT, UNKNOWN_AGENT, None]
    rows = [(row_id, row_id // 2, agent) for row_id, agent in enumerate(agents)]
    return make_df(spark, "id int, message_id int, agent string", rows)


def test_outcomes_and_summaries(requests, catalog):
    enriched = add_device_summary(
        lookup_user_agent(requests, catalog, "agent", SUMMARY_CAPABILITIES)
    )
    assert collect_tuples(
        enriched, "id", "outcome", "lookup_error", "device_name", "device_os_label"
    ) == [
        (0, "matched", None, "Acme A1", "Handix 9"),
        (1, "matched", None, None, "Handix"),
        (2, "failed", "Detection failed", None, None),
        (3, "generic", None, "", None),
        (4, "generic", None, "", None),
    ]


def test_selecting_capabilities_during_or_after_lookup_is_equivalent(requests, catalog):
    capabilities = ["is_tablet", "resolution_width", "input_kind"]
    preselected_df = lookup_user_agent(
        requests, catalog, "agent", capabilities, typed=True
    )
    full_df = lookup_user_agent(requests, catalog, "agent", ALL_CAPABILITIES)
    for df in (preselected_df, select_capabilities(full_df, capabilities, typed=True)):
        assert collect_tuples(df, "id", "device_id", *capabilities) == [
            (0, "acme_a1", False, 1080, "touch"),
            (1, "borea_tab", True, None, None),
            (2, None, None, None, None),
            (3, "generic", False, None, None),
            (4, "generic", False, None, None),
        ]


def test_second_lookup_overwrites_previous_result(requests, catalog):
    first = lookup_user_agent(requests, catalog, "agent", [])
    second = lookup_user_agent(first, catalog, lit(TABLET_AGENT), [])
    assert second.columns == first.columns
    assert collect_tuples(second, "device_id") == [("borea_tab",)] * 5


def test_device_headers_take_precedence_over_user_agent(spark, catalog):
    header_lists = [
        [
            ("User-Agent", UNKNOWN_AGENT),
            ("x-operamini-phone-ua", TABLET_AGENT),
            ("DEVICE-STOCK-UA", PHONE_AGENT),
        ],
        [
            ("Device-Stock-UA", PHONE_AGENT),
            ("device-stock-ua", ""),
            ("user-agent", TABLET_AGENT),
        ],
        [],
    ]
    df = make_df(
        spark, f"id int, headers {HEADER_LIST_TYPE}", list(enumerate(header_lists))
    )
    assert collect_tuples(
        lookup_headers(df, catalog), "id", "agent_header", "device_id"
    ) == [
        (0, "device-stock-ua", "acme_a1"),
        (1, "user-agent", "borea_tab"),
        (2, None, "generic"),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_lookups_work_on_streams(request, session, catalog_path, tmp_path):
    spark = request.getfixturevalue(session)
    source = samples.write_table(tmp_path, "video_events", [samples.video_event(1, 0)])
    events = stream_parquet(spark, source, "video_events")
    enriched = lookup_user_agent(events, spark.read.parquet(catalog_path), "user_agent")
    writer = enriched.writeStream.trigger(availableNow=True)
    output = str(tmp_path / "out")
    writer.start(
        output, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_tuples(spark.read.parquet(output), "device_id") == [("acme_a1",)]


def test_mobile_tablets_are_handsets_but_not_phones(spark):
    flags_ddl = ", ".join(f"{name} boolean" for name in FLAG_CAPABILITIES[:4])
    rows = [
        ("mobile tablet", False, True, False, True),
        ("plain phone", False, False, True, False),
        ("perhaps a tablet", True, None, None, None),
        ("desktop", False, False, False, False),
    ]
    devices = make_df(spark, f"name string, {flags_ddl}", rows)

    def get_device_names(device_class):
        return {
            device.name
            for device in filter_device_class(devices, device_class).collect()
        }

    assert get_device_names("handset") == {
        "mobile tablet",
        "plain phone",
        "perhaps a tablet",
    }
    assert get_device_names("phone") == {"plain phone"}
    assert get_device_names("tablet") == {"mobile tablet"}
    with pytest.raises(ValueError, match="unknown device class"):
        get_device_names("watch")


def test_error_policies(requests, catalog):
    enriched = lookup_user_agent(requests, catalog, "agent", [])

    def get_retained_ids(df, policy):
        return [
            row_id for (row_id,) in collect_tuples(apply_error_policy(df, policy), "id")
        ]

    assert get_retained_ids(enriched, "keep") == [0, 1, 2, 3, 4]
    assert get_retained_ids(enriched, "drop") == [0, 1, 3, 4]
    assert get_retained_ids(enriched, "drop_message") == [0, 1, 4]
    assert get_retained_ids(enriched.filter("id != 2"), "fail") == [0, 1, 3, 4]
    with pytest.raises(LookupFailedError, match="^Detection failed$"):
        get_retained_ids(enriched, "fail")
    with pytest.raises(ValueError, match="unknown policy"):
        get_retained_ids(enriched, "retry")


def as_attributes(capabilities: dict) -> dict:
    return {f"device.{name}": value for name, value in capabilities.items()}


@pytest.mark.parametrize(
    ("source", "attributes", "route", "added"),
    [
        (
            HeaderSource(prefix="h.", attribute_name="agent"),
            {
                "h.user-agent": PHONE_AGENT,
                "h.Old-User-Agent": TABLET_AGENT,
                "agent": TABLET_AGENT,
                "device.x": None,
            },
            "success",
            as_attributes(PHONE_CAPABILITIES),
        ),
        (
            HeaderSource(prefix="other."),
            {"User-Agent": PHONE_AGENT, "device.brand_name": "stale"},
            "success",
            as_attributes(GENERIC_DEVICE),
        ),
        (
            HeaderSource(prefix="h.User-Agent"),
            {"h.User-Agent": BROKEN_AGENT},
            "failure",
            {"failure.cause": "Detection failed"},
        ),
        (
            HeaderSource(prefix=" ", attribute_name="agent"),
            {"agent": PHONE_AGENT},
            "success",
            as_attributes(PHONE_CAPABILITIES),
        ),
    ],
    ids=["prefix wins", "prefix matches nothing", "failed lookup", "named attribute"],
)
def test_attribute_records_are_enriched_and_routed(
    spark, catalog, source, attributes, route, added
):
    schema = "attrs map<string, string>, payload binary, outcome string"
    records = make_df(spark, schema, [(attributes, b"\x00\xff", "the record's own")])
    enriched = enrich_attributes(records, catalog, source)
    assert tuple(enriched.first()) == (
        attributes | added,
        b"\x00\xff",
        "the record's own",
        route,
    )


def test_blank_header_settings_are_rejected():
    with pytest.raises(ValueError, match="prefix or the name"):
        HeaderSource(prefix=" ", attribute_name="")
