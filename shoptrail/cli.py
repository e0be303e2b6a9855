"""Command-line interface. On a cluster, submit `shoptrail/__main__.py` with the same arguments."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from shoptrail.operators.validation import ValidationRules
from shoptrail.plans.daily import (
    get_processing_date,
    load_and_run_daily,
    run_daily,
    run_initial_load,
    build_run_summary,
)
from shoptrail.plans.loading import load_keyed_delivery
from shoptrail.plans.publishing import publish_views
from shoptrail.plans.warehouse import Warehouse
from shoptrail.queries.catalog import QUERIES
from shoptrail.schemas import RECEIVED_EVENTS_SCHEMA
from shoptrail.session import start_session
from shoptrail.sources.feeds import Feed

_QUERY_OPTION_NAMES = ("root", "now", "run_date", "first_day", "last_day", "database")


def _rules(arguments: argparse.Namespace) -> ValidationRules:
    overrides = {
        rule.name: getattr(arguments, rule.name, None)
        for rule in fields(ValidationRules)
    }
    return ValidationRules(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {
        name: value
        for name in _QUERY_OPTION_NAMES
        if (value := getattr(arguments, name)) is not None
    }
    options |= (
        {"rules": rules} if (rules := _rules(arguments)) != ValidationRules() else {}
    )
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(f"{arguments.name} takes no {', '.join(unsupported)}")
    result = query(start_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _run_initial_load(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(start_session(), arguments.warehouse)
    run_initial_load(arguments.extracts, warehouse, _rules(arguments))
    warehouse.health.read().orderBy("monitor_date", ascending=False).show(30)


def _run_daily(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(start_session(), arguments.warehouse)
    now = arguments.now or datetime.now(timezone.utc)
    if arguments.extracts:
        load_and_run_daily(
            arguments.extracts,
            warehouse,
            now,
            _rules(arguments),
            arguments.keep_history,
        )
    else:
        events = Feed.at(warehouse.spark, [arguments.events], RECEIVED_EVENTS_SCHEMA)
        run_daily(events, warehouse, now, _rules(arguments), arguments.keep_history)
    if arguments.database:
        publish_views(warehouse, arguments.database)
    warehouse.findings.read().show(30, truncate=False)
    build_run_summary(warehouse, get_processing_date(now)).show(
        truncate=False, vertical=True
    )


def _run_delivery(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(start_session(), arguments.warehouse)
    load_keyed_delivery(arguments.files, warehouse)
    warehouse.delivered_events.read().groupBy("delivery").count().orderBy(
        "delivery", ascending=False
    ).show()


def _build_rules_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    rules_group = parser.add_argument_group("what the validator accepts")
    rules_group.add_argument("--expected-event-names", nargs="+", metavar="NAME")
    rules_group.add_argument(
        "--revenue-threshold",
        type=Decimal,
        metavar="AMOUNT",
        help="a purchase must bring more",
    )
    rules_group.add_argument(
        "--bot-regex",
        metavar="REGEX",
        help="matches the user agents of robots, in any case",
    )
    rules_group.add_argument("--max-null-client-share", type=float, metavar="FRACTION")
    rules_group.add_argument(
        "--max-revenue-drop",
        type=float,
        metavar="FRACTION",
        help="from one day to the next",
    )
    rules_group.add_argument(
        "--large-gap", type=lambda hours: timedelta(hours=float(hours)), metavar="HOURS"
    )
    rules_group.add_argument("--max-events-per-client", type=int, metavar="COUNT")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics for a web shop."
    )
    subparsers = parser.add_subparsers(required=True)
    parents = [_build_rules_parser()]
    subparsers.add_parser("list", help="name every query").set_defaults(
        run=_list_queries
    )

    query = subparsers.add_parser(
        "query", parents=parents, help="run one query over a folder of data sets"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--root", help="where the live tables are that the query writes or reads"
    )
    query.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the current time, in UTC unless it names a zone",
    )
    for option in ("--run-date", "--first-day", "--last-day"):
        query.add_argument(option, type=date.fromisoformat, metavar="DATE")
    query.add_argument(
        "--database",
        help="the catalog database in which a query publishes the live tables",
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument(
        "--rows", type=int, default=30, help="how many rows to print otherwise"
    )
    query.set_defaults(run=_run_query)

    first_load = subparsers.add_parser(
        "first-load",
        parents=parents,
        help="fill a new warehouse from daily CSV extracts",
    )
    first_load.add_argument("warehouse")
    first_load.add_argument("extracts", nargs="+", help="CSV files, or folders of them")
    first_load.set_defaults(run=_run_initial_load)

    daily = subparsers.add_parser(
        "daily",
        parents=parents,
        help="process yesterday; run it again to resume after a stop",
    )
    daily.add_argument("warehouse")
    source_group = daily.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--extracts",
        nargs="+",
        help="CSV files, or folders of them; known files are skipped",
    )
    source_group.add_argument("--events", help="a Parquet table of all received events")
    daily.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the time of the run, by default the present",
    )
    daily.add_argument(
        "--keep-history",
        action="store_true",
        help="keep the earlier sessions of active clients",
    )
    daily.add_argument(
        "--database",
        help="publish staging, sessions, attribution and health as views in it",
    )
    daily.set_defaults(run=_run_daily)

    deliver = subparsers.add_parser(
        "deliver", help="load one delivery of CSV files that bring their own key"
    )
    deliver.add_argument("warehouse")
    deliver.add_argument("files", nargs="+", help="CSV files, or folders of them")
    deliver.set_defaults(run=_run_delivery)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parsed_args = _build_parser().parse_args(arguments)
    parsed_args.run(parsed_args)
