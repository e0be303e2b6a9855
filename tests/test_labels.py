"""Test the row-level parsing and classification rules for events."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, collect_set

from shoptrail.functions.agents import device, is_bot, is_monitored_bot
from shoptrail.functions.channels import (
    clean_channel,
    clean_channel_step,
    staged_channel,
)
from shoptrail.functions.events import PURCHASE
from shoptrail.functions.payload import (
    canonical_payload,
    has_invalid_payload,
    with_parsed_payload,
)
from shoptrail.functions.times import parse_timestamp
from shoptrail.operators.staging import (
    get_purchase_events,
    get_purchase_events,
    stage_events,
    with_channels,
)
from shoptrail.schemas import STRING, columns
from tests.builders import make_event, make_df


def make_purchases_with_payloads(spark, payloads):
    return make_df(
        spark,
        [
            make_event("a", "03-01 10:00", PURCHASE, event_data=payload)
            for payload in payloads
        ],
    )


def test_channel_classification(spark):
    utm_referrer = "https://a.example/q?utm_source=news"
    cases = [
        ('{"utm_source":"email"}', "/p?utm_source=ads&x=1", None, "email", "email", 1),
        ('{"utm_sourc\\u0065":"escaped"}', "/p", None, "escaped", "escaped", 1),
        ('{"utm_source":""}', "/p", None, "", "direct", 5),
        (
            '{"utm_source":null,"a":{"utm_source":"nested"}}',
            "/p",
            None,
            "direct",
            "direct",
            5,
        ),
        (None, "/p?utm_source=ads&x=1", None, "ads", "ads", 2),
        (None, "/p?utm_source=ads", None, "ads?", "ads", 2),
        (
            None,
            "/p?utm_source=ads#top",
            "https://a.example/q",
            "ads#top?https://a.example/q",
            "ads",
            2,
        ),
        (None, "/p?gclid=G1&utm_source=ads", None, "G1", "gclid", 2),
        (None, "/p?gclid=&irclickid=I1&", None, "I1", "irclickid", 2),
        (None, "/p", utm_referrer, "news", "news", 3),
        (None, None, utm_referrer, "a.example", "news", 3),
        (None, "/p", "https://a.example:8443/q", "a.example:8443", "a.example:8443", 4),
        (None, "/p", "https://a.example?x", "a.example?x", "a.example", 4),
        (
            None,
            "https://shop.example/b",
            "https://shop.example/a",
            "shop.example",
            "direct",
            5,
        ),
        (None, "/p", "a.example/q", "direct", "direct", 5),
        (None, "/p?UTM_SOURCE=x&my_gclid=1", "", "direct", "direct", 5),
    ]
    events_df = make_df(
        spark, cases, columns(event_data=STRING, page_url=STRING, referrer=STRING)
    )
    assert (
        with_channels(
            events_df,
            staged=staged_channel,
            clean=clean_channel,
            step=clean_channel_step,
        ).collect()
        == cases
    )


def test_device_and_bot_classification(spark):
    cases = [
        ("IPHONE", "mobile", False, False),
        ("Android Tablet", "mobile", False, False),
        ("iPad Mobile", "mobile", False, False),
        ("iPad Édition", "tablet", False, False),
        ("ıpad", "desktop", False, False),
        ("Cubot Mobile", "mobile", True, True),
        ("A-SPIDER", "desktop", True, False),
        (None, "desktop", False, False),
    ]
    user_agents_df = make_df(spark, cases, columns(user_agent=STRING))
    assert (
        user_agents_df.select("*", device(), is_bot(), is_monitored_bot()).collect()
        == cases
    )


def test_revenue_parsing(spark):
    expected = {
        '{"revenue": 12.5}': Decimal("12.5"),
        '{"revenue": "20"}': 20,
        '{"revenue": 1.5e2}': 150,
        '{"revenue": -0.00005}': Decimal("-0.0001"),
        '{"revenue": 12345678901234.56784}': Decimal("12345678901234.5678"),
        '{"revenue": 1, "revenue": 2}': 2,
        '{"revenue": 1e14}': None,
        '{"revenue": "12,50"}': None,
        '{"revenue": "NaN"}': None,
        '{"revenue": true}': None,
        '{"Revenue": 1}': None,
        '[{"revenue": 1}]': None,
        '{"revenue": 1} and more': None,
    }
    assert (
        dict(
            stage_events(make_purchases_with_payloads(spark, expected))
            .select("event_data", "revenue")
            .collect()
        )
        == expected
    )


def test_transaction_ids_are_parsed_as_strings(spark):
    expected = {
        '{"transaction_id": 17}': "17",
        '{"transaction_id": ""}': "",
        '{"transaction_id": null}': None,
    }
    purchases_df = get_purchase_events(
        stage_events(make_purchases_with_payloads(spark, expected))
    )
    assert (
        dict(purchases_df.select("event_data", "transaction_id").collect()) == expected
    )


def test_valid_payload_requires_exactly_one_json_value(spark):
    valid = [None, "null", "1", '"text"', "[]", ' {\n"a": 1}\n', '{"a": 1, "a": 2}']
    # Synthetic, intentionally malformed payloads.
    invalid = [
        "",
        " ",
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        "{}{}",
        "1,2",
        "1]",
        "1],[2",
        "NaN",
        "01",
        '"\n"',
        '"open',
    ]
    result_df = with_parsed_payload(
        make_purchases_with_payloads(spark, valid + invalid)
    ).select("event_data", has_invalid_payload())
    assert [text for text, is_invalid in result_df.collect() if is_invalid] == invalid


def test_payloads_compare_by_value(spark):
    expected_groups = [
        {
            '{"x":1,"y":[2,3]}',
            '{ "y": [2.0, 3],\n"x": 1.00 }',
            '{"x":1e0,"y":[2,30E-1]}',
            '{"\\u0078":1,"y":[2,3]}',
        },
        {'{"x":1,"y":[3,2]}'},
        {"0.00005", "5e-05"},
        {"100", "100.0", "1E2"},
        {'"1E2"'},
        {'"100"'},
        {"12345678901234567890.1"},
        {"12345678901234567890.2"},
        {"1e21", "1" + "0" * 21, "0.1E+22"},
        {"-1e-19", "-0." + "0" * 18 + "10"},
        {"1e60", "1" + "0" * 60 + ".0"},
        {"1e-38", "0." + "0" * 37 + "1"},
        {"2.5", "2.5" + "0" * 50, "25e-1"},
        {"0", "-0.0", "0e99"},
        {"7" * 41 + "1"},
        {"7" * 41 + "2"},
        {"1e400"},
        {"1e401"},
        {"{x"},
        {"{ x"},
    ]
    payloads_df = with_parsed_payload(
        make_purchases_with_payloads(spark, set().union(*expected_groups))
    )
    actual_groups = (
        payloads_df.groupBy(canonical_payload())
        .agg(collect_set("event_data"))
        .collect()
    )
    assert {frozenset(texts) for _, texts in actual_groups} == set(
        map(frozenset, expected_groups)
    )


def test_numeric_transaction_id_preserves_precision(spark):
    ids = ["7" * 41 + "1", "7" * 41 + "2", "9" * 38, "12"]
    purchases_df = make_purchases_with_payloads(
        spark,
        [
            f'{{"transaction_id": {transaction_id}, "note": "{"1" * 50}"}}'
            for transaction_id in ids
        ],
    )
    assert sorted(
        row.transaction_id
        for row in get_purchase_events(stage_events(purchases_df)).collect()
    ) == sorted(ids)


def test_long_payloads_and_urls_are_fully_parsed(spark):
    payload = '{"note": "' + 'a\\"' * 50_000 + '", "weight": 1e0, "revenue": 7}'
    url = "/p?" + "x=1&" * 50_000 + "utm_source=last&"
    events_df = make_df(
        spark, [make_event("a", None, PURCHASE, event_data=payload, page_url=url)]
    )
    assert stage_events(events_df).select("channel", "revenue").collect() == [
        ("last", 7)
    ]
    assert (
        with_parsed_payload(events_df)
        .select(canonical_payload())
        .first()[0]
        .endswith('"revenue":7,"weight":1}')
    )


def test_timestamp_parsing_is_strict(spark):
    valid = {
        "2025-03-01 10:00:00": datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00.000001Z": datetime(2025, 3, 1, 10, 0, 0, 1),
        "2025-03-01T00:30:00.5+01:00": datetime(2025, 2, 28, 23, 30, 0, 500000),
    }
    invalid = [
        "2025-02-30 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01",
        " 2025-03-01 10:00:00",
        "1740823200",
    ]
    invalid += [
        "2025-03-01 10:00:00.1234567",
        "2025-03-01 10:00:00+0100",
        "2025-03-01 10:00:00\n",
    ]
    expected = valid | dict.fromkeys(invalid)
    df = make_df(spark, zip(expected), columns(text=STRING))
    assert dict(df.select("text", parse_timestamp(col("text"))).collect()) == expected


def test_unified_client_event_date_and_non_purchase_revenue(spark):
    events = [
        make_event("", "03-01 23:59:59.999999", clientid="new", payload={"revenue": 5}),
        make_event(None, None, f"{PURCHASE} ", clientid="new", payload={"revenue": 5}),
    ]
    staged_df = stage_events(make_df(spark, events)).select(
        "unified_client", "event_date", "revenue"
    )
    assert staged_df.collect() == [("", date(2025, 3, 1), 0), ("new", None, 0)]
