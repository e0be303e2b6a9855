"""Builders for small test inputs. All clients, addresses and orders built with them are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.functions.events import PAGE_VIEW, PURCHASE, STANDARD_EVENTS
from shoptrail.schemas import LANDED_EVENTS_SCHEMA, RECEIVED_EVENTS_SCHEMA
from shoptrail.sources.datasets import DATASETS


def at(text):
    """Parse a string like '03-01 10:30' as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def make_event(client, ts, name=PAGE_VIEW, channel=None, payload=None, **columns):
    """Build a raw event whose arrival time defaults to its event time. Any channel is the payload's `utm_source`."""
    ts = at(ts) if isinstance(ts, str) else ts
    payload = (payload or {}) | ({"utm_source": channel} if channel else {})
    return {
        "client_id": client,
        "ts": ts,
        "event_name": name,
        "event_data": json.dumps(payload) if payload else None,
        "loaded_at": ts or at("03-01 00:00"),
    } | columns


def make_purchase(client, ts, transaction_id, revenue, channel=None, **columns):
    return make_event(
        client,
        ts,
        PURCHASE,
        channel,
        {"transaction_id": transaction_id, "revenue": revenue},
        **columns,
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=RECEIVED_EVENTS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_datasets(folder, base_dir=None, **rows):
    """Write every dataset to `folder`, with the given rows appended to those in `base_dir`, if provided."""
    for name, schema in DATASETS.items():
        table = make_arrow_table(rows.get(name, []), schema)
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(f"{base_dir}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def make_edge_case_events(count, seed=0):
    """Generate events with many ties, duplicates and nulls, skewed so that a third come from one client.

    Timestamps fall on a coarse grid or one microsecond off it, so many pairs land exactly on or just
    beside the session gap, day and lookback boundaries.
    """
    choice = random.Random(seed).choice
    rows = []
    for i in range(count):
        ts = at("02-21 00:00") + timedelta(
            days=choice(range(17)),
            minutes=choice([-60, -30, -15, 0, 5, 30, 720]),
            microseconds=choice([0, 0, 0, 1, -1]),
        )
        client = choice(
            ["busy", choice(["", None, "Busy", "é"]), f"c{choice(range(count // 12))}"]
        )
        event_name = choice(
            [
                *STANDARD_EVENTS,
                PAGE_VIEW,
                PAGE_VIEW,
                PURCHASE,
                choice([None, "", "Page_Viewed"]),
            ]
        )
        purchase_payload = {
            "transaction_id": choice(
                [f"t{i}", f"t{i}", f"t{choice(range(9))}", choice([None, "", 7])]
            ),
            "revenue": choice([10, 10, 25.5, "99.99", 0.00005, 0, -3, None, "free"]),
        }
        row = make_event(
            client,
            choice([ts] * 30 + [None]),
            event_name,
            choice([None, None, None, "mail", "Mail", "ads", "direct", f"rare{i}"]),
            purchase_payload if event_name == PURCHASE else None,
            pkey=choice([f"k{i}"] * 8 + [None, "shared"]),
            page_url=choice(
                [
                    None,
                    "/a",
                    "/a#top",
                    "/b?x=1",
                    "/c",
                    f"/b?gclid={i}",
                    "https://shop.example/",
                ]
            ),
            referrer=choice(
                [
                    None,
                    None,
                    None,
                    "",
                    "https://shop.example/a",
                    "https://news.example?utm_source=",
                ]
            ),
            user_agent=choice(
                [None, "", "iPhone", "iPad", "Desk", "Desk", "A-Spider", "ROBOT"]
            ),
            loaded_at=ts + timedelta(hours=choice([0, 0, 0, 0, 1, 24, -24, 30, 100])),
        )
        row |= choice(
            [{}] * 12
            + [{"client_id": None, "clientid": client}] * 4
            + [{"clientid": f"c{i % 9}"}]
        )
        rows += choice(
            [[row]] * 8
            + [
                [row, row],
                [row, row | {"loaded_at": row["loaded_at"] + timedelta(days=6)}],
            ]
        )
    return rows


def make_edge_case_extracts():
    """Build archived CSV records with schema drift, quoting edge cases and malformed rows."""
    files = {
        "east 50%/events_20250228.csv": [
            "client_id,referrer,event_data,timestamp",
            'c1,r1,"{""a"": 1, ""b"": ""x\\""""}",2025-02-28 10:00:00',
            'c1,"two\nlines","carriage\r\nreturn",2025-02-28T10:00:00.5+02:00',
            "",
            '"short, after, an, empty, record, with, commas"',
            " ",
            '""',
            ",,,",
            "#7, padded ,back\\slash\\",
            '"NA",None,nan,N/A',
            "007,it's,größe,2025-02-30 10:00:00",
            "a,b,c,d,",
            'a,"b,c",d,e,f',
            "client_id,referrer,event_data,timestamp",
        ],
        "east 50%/events_20250301.csv": [
            '"clientId",consent,event_data,client_id',
            "c2,yes,{},",
            "c2,yes,{},",
        ],
        "west[1]*/events_20250301.csv": [
            "clientid,Referrer,a.b,`,event_name",
            "not,these,two,either,page_viewed",
        ],
        "events_20250302.csv": ["page_url"],
    }
    return [
        (path, datetime.strptime(path[-12:-4], "%Y%m%d").date(), record_number, text)
        for path, records in files.items()
        for record_number, text in enumerate(records)
    ]


def make_edge_case_datasets(count, seed=0):
    """Build edge-case events and extracts, plus landed and stored rows that overlap and conflict with the events."""
    events = make_edge_case_events(count, seed)
    choice = random.Random(seed).choice
    timestamped_events = [row for row in events if row["ts"]]
    stale_values = {"last_updated_date": date(2025, 1, 1), "device": "tablet"}
    stale_values |= dict.fromkeys(
        ["first_channel", "last_channel", "first_click_channel", "last_click_channel"],
        "old",
    )
    stale_values |= dict.fromkeys(
        ["page_views", "add_to_carts", "checkouts_started", "purchases"], 1
    )

    def make_stored_session(row):
        bounds = {
            "session_start": row["ts"] - timedelta(hours=choice([0, 1, 60])),
            "session_end": row["ts"],
        }
        return (
            stale_values
            | bounds
            | {"unified_client": row["client_id"], "session_id": choice(range(1, 9))}
        )

    def make_stored_transaction(row):
        transaction_id = choice(
            [None, "", "7", f"t{choice(range(9))}", f"t{choice(range(count))}"]
        )
        return stale_values | {
            "transaction_id": transaction_id,
            "revenue": choice([None, Decimal(1)]),
            "purchase_date": row["ts"].date(),
        }

    def make_landed_event(row):
        return {
            name: str(row.get(name.removesuffix("_text")) or "")
            for name in LANDED_EVENTS_SCHEMA.names
        }

    return {
        "raw_events": events,
        "extract_records": make_edge_case_extracts(),
        "landed_events": list(map(make_landed_event, events)),
        "stored_sessions": list(map(make_stored_session, timestamped_events[::9])) * 2,
        "stored_attribution": list(
            map(make_stored_transaction, timestamped_events[::9])
        ),
    }
