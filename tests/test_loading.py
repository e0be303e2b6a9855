"""Test ingestion of CSV files and landing tables: schema drift, quarantined records and primary keys."""

import csv
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail import schemas
from shoptrail.operators.ingest import EVENT_TIME_ORDER, typed_events
from shoptrail.plans import loading
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.loading import extracts_to_keyed_events
from shoptrail.session import overriding
from shoptrail.sources.archive import restore_extracts
from shoptrail.sources.csv_files import list_files, read_csv_files
from shoptrail.sources.csv_records import scan_records
from tests.builders import at, make_edge_case_extracts, make_df
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.stopping import run_with_crashes

# Synthetic test data. The second file starts with a byte order mark and uses CRLF line endings.
FILES = {
    "events_20250228.csv": 'client_id,referrer,event_data\nc1,NA,"{""a"": 1,\n""b"": 2}"\n\nshort\nshort\n1,2,3,4\n',
    "events_20250301.csv": "\ufeffconsent,event_data,client_id\r\n007, {} ,c2\r\n,,short\r\n",
}

# Raw CSV fields, including unescaped quotes and embedded newlines that look like record delimiters.
CSV_FIELD_STRATEGY = st.sampled_from(
    [
        "",
        "é",
        '5" nail',
        '""',
        '"a,b"',
        '"""\n\n"""',
        '"x\r\n,"",y"',
        '"' + "1,2\n" * 25 + '"',
    ]
)


@pytest.fixture
def extracts(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    return [str(tmp_path / name) for name in FILES]


@pytest.fixture
def quarantine(tables):
    return tables.long_records


def test_combined_files_are_standard_csv_with_union_of_columns(
    spark, tmp_path, extracts, quarantine
):
    monthly_table = loading.combine_extracts(
        spark, extracts, str(tmp_path / "monthly"), quarantine
    )
    written_rows = []
    for path in Path(monthly_table.folders()[0]).glob("*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            month, records = path.parent.name.removeprefix(
                "extract_month="
            ), csv.DictReader(file)
            written_rows += [
                (month, row["client_id"], row["event_data"], row["consent"])
                for row in records
            ]
    february_rows = [
        ("2025-02", "c1", '{"a": 1,\n"b": 2}', ""),
        *[("2025-02", "short", "", "")] * 2,
    ]
    assert_same_rows(
        written_rows,
        [
            *february_rows,
            ("2025-03", "c2", " {} ", "007"),
            ("2025-03", "short", "", ""),
        ],
    )
    (malformed_row,) = quarantine.read().collect()
    assert (
        malformed_row.file_path.endswith("events_20250228.csv")
        and malformed_row.record_text == "1,2,3,4"
    )


def test_landing_load_is_idempotent_and_does_not_infer_types(
    extracts, tables, quarantine
):
    for _ in range(2):
        loading.load_landing_table(extracts, tables.landing, quarantine)
    landing_df = tables.landing.read()
    assert dict(landing_df.dtypes) == dict.fromkeys(
        ["client_id", "referrer", "event_data", "consent"], "string"
    )
    expected = [("c1", "NA", ""), ("c2", "", "007"), *[("short", "", "")] * 3]
    assert_same_rows(landing_df.select("client_id", "referrer", "consent"), expected)


def test_duplicate_blank_and_multiline_headers_get_distinct_column_names(
    spark, tmp_path
):
    (tmp_path / "odd.csv").write_text('a,a,,"two\nlines",A\n1,2,3,4,5\n')
    record = read_csv_files(spark, [str(tmp_path)]).accepted.drop("source_file").first()
    assert record.asDict() == {
        "a": "1",
        "a_2": "2",
        "column_3": "3",
        "two\nlines": "4",
        "A": "5",
    }


def test_extract_restored_in_multiple_parts_matches_single_part(spark, tmp_path):
    records_df = make_df(
        spark, make_edge_case_extracts(), schemas.EXTRACT_RECORDS_SCHEMA
    )
    loaded_dfs = []
    for part_size in (3, 1000):
        restore_extracts(
            records_df, f"{tmp_path}/{part_size}", records_per_part=part_size
        )
        loaded_dfs.append(
            loading.parse_extract_events(
                read_csv_files(spark, [f"{tmp_path}/{part_size}"])
            )
        )
    assert len(list(tmp_path.glob("3/*/*/part*"))) > len(
        list(tmp_path.glob("1000/*/*/part*"))
    )
    assert_same_rows(*loaded_dfs)


@given(
    records=st.lists(
        st.lists(CSV_FIELD_STRATEGY, max_size=4).map(",".join), min_size=40, max_size=60
    )
)
def test_records_round_trip_with_small_file_splits(spark, tmp_path, records):
    (tmp_path / "events.csv").write_text(
        "".join(f"{record}\r\n" for record in records), encoding="utf-8", newline=""
    )
    with overriding(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.maxPartitionNum": "4",
        },
    ):
        headers_df, records_df = scan_records(spark, [str(tmp_path)])
    expected = [(record,) for record in records if record]
    assert_same_rows(headers_df.select("header"), expected[:1])
    assert_same_rows(records_df.select("record_text"), expected[1:])


def test_loaded_rows_are_independent_of_split_size(spark, extracts):
    single_split = read_csv_files(spark, extracts)
    with overriding(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "10",
            "spark.sql.files.maxPartitionNum": "4",
        },
    ):
        multi_split = read_csv_files(spark, extracts)
    assert_same_rows(
        loading.parse_extract_events(multi_split),
        loading.parse_extract_events(single_split),
    )
    assert_same_rows(multi_split.too_long, single_split.too_long)


def test_headers_colliding_with_internal_column_names_are_preserved(
    spark, tmp_path, tables, quarantine
):
    (tmp_path / "events_20250301.csv").write_text(
        "commit,source_file,extract_month,fields,layout\n1,2,3,4,5\n"
    )
    monthly_table = loading.combine_extracts(
        spark, [f"{tmp_path}/events_20250301.csv"], f"{tmp_path}/months", quarantine
    )
    loading.load_landing_table(
        monthly_table.folders(), tables.landing, tables.long_landing_records
    )
    for table in (monthly_table, tables.landing):
        assert table.read().select(
            "commit", "source_file", "extract_month", "fields"
        ).collect() == [tuple("1234")]


def test_parses_field_with_many_escaped_quotes(spark, tmp_path):
    value = '"a",' * 50_000
    (tmp_path / "long.csv").write_text(
        'first,second\n"' + value.replace('"', '""') + '"\n'
    )
    assert read_csv_files(spark, [str(tmp_path)]).accepted.first()[1:] == (value, None)


def test_keys_are_independent_of_file_batching(spark, tmp_path, extracts):
    def load_batches(name, *batches):
        tables = Warehouse(spark, f"{tmp_path}/{name}")
        for paths in batches:
            loading.load_new_extracts(
                list_files(spark, paths), tables, at("03-02 06:00")
            )
        return tables.events.read()

    single_batch_df = load_batches("at-once", extracts)
    assert_same_rows(
        load_batches("apart", extracts[1:], extracts, extracts), single_batch_df
    )
    assert to_sorted_tuples(
        single_batch_df.filter("client_id = 'short'").select("occurrence")
    ) == [(1,), (2,), (3,)]


def test_sample_extracts_get_unique_keys(spark, medium_data):
    events = extracts_to_keyed_events(spark, medium_data).collect()
    assert len({row.pkey for row in events} - {None}) == len(events)
    assert_same_rows(
        [row[1:] for row in events],
        run_reference_sql("numbered_extract_events", medium_data)[1],
    )


def test_landing_rows_are_accepted_or_rejected_with_reason(spark, tables):
    def make_landing_df(*rows):
        return make_df(
            spark,
            [{"pkey": key, "ts_text": ts} for key, ts in rows],
            schemas.LANDED_EVENTS_SCHEMA,
        )

    events_table = tables.typed_events
    rejected_table = tables.rejected_landing
    first_batch = make_landing_df(
        ("k", "junk"), *[("k", "2025-03-01 10:00:00")] * 2, ("", ""), ("K", "")
    )
    for batch, label in (
        (first_batch, "one"),
        (first_batch, "one"),
        (make_landing_df(("k", "2025-01-01 10:00:00"), ("n", "")), "two"),
    ):
        loading.append_new_events(
            typed_events(batch), events_table, rejected_table, EVENT_TIME_ORDER, label
        )
    assert_same_rows(
        events_table.read().select("pkey", "ts"),
        [("k", at("03-01 10:00")), ("K", None), ("n", None)],
    )
    assert to_sorted_tuples(rejected_table.read().select("reason")) == [
        ("conflict",),
        ("known_key",),
        ("null_key",),
        ("repeat",),
    ]


def test_keyed_deliveries_are_loaded_exactly_once(tmp_path, tables):
    first_csv = "Pkey,timestamp,clientId,extra\nk,2025-03-01T10:00:00Z,c,x\n"
    deliveries = {
        "one": first_csv,
        "two": "client_id,Pkey\nlate,k\nNA,n\nkeyless,\n",
        "one again": first_csv,
    }
    for (name, text), expected_commits in zip(deliveries.items(), (4, 4, 0)):
        (tmp_path / name).write_text(text)
        assert (
            run_with_crashes(
                lambda: loading.load_keyed_delivery([f"{tmp_path}/{name}"], tables)
            )
            == expected_commits
        )
    loaded_df = tables.delivered_events.read().select(
        "pkey", "ts", "clientid", "client_id", "delivery"
    )
    assert_same_rows(
        loaded_df, [("k", at("03-01 10:00"), "c", None, 1), ("n", None, None, "NA", 2)]
    )
    assert to_sorted_tuples(tables.rejected_deliveries.read().select("reason")) == [
        ("known_key",),
        ("null_key",),
    ]
    assert_same_rows(
        tables.delivered_text.read().select("extra"),
        [("x",), (None,), (None,), (None,)],
    )
