"""Run the jobs from a shell or a scheduler: `python -m farelens COMMAND`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from farelens import schemas
from farelens.jobs import collector, interchange, reports
from farelens.jobs.log import (
    adopt_log,
    compact_log,
    compact_run_tables,
    open_horizon,
    open_log,
)
from farelens.jobs.repair import repair_log
from farelens.jobs.tables import SIGNAL_STATE
from farelens.operators.digest import daily_digest, section_sort_key
from farelens.plans.collection import plan_searches
from farelens.session import build_session
from farelens.sources.csv_log import write_csv_log
from farelens.sources.files import Location
from farelens.sources.state_files import write_state_files
from farelens.sources.store import Store
from farelens.sources.tables import read_parquet
from farelens.streaming import alerts, views
from farelens.streaming.collector import start_collector, start_ingest
from farelens.streaming.digest import start_chat_replies, start_digest
from farelens.streaming.runner import read_parquet_stream


def utc_today() -> date:
    return datetime.now(UTC).date()


def plan(
    spark: SparkSession,
    tables: str,
    out: str,
    end_date: date,
    today: date | None = None,
    same_day: bool = False,
) -> None:
    """Write the search plan for the next run."""
    plan_searches(spark, tables, today or utc_today(), end_date, (same_day,), out)


def adopt(
    spark: SparkSession, store: str, log: str, sent_signals: str | None = None
) -> None:
    """Initialize a store from an existing Parquet log and optional signal state."""
    adopt_log(Store(spark, store), log)
    if sent_signals:
        interchange.adopt_signal_state(
            Store(spark, store), read_parquet(spark, sent_signals, schemas.SENT_SIGNALS)
        )


def collect(spark: SparkSession, store: str, pages: str, site_rules: str) -> None:
    """Ingest a batch of search pages into the log and write the resulting alerts to the outbox."""
    rules_df = read_parquet(spark, site_rules, schemas.SITE_RULES)
    collector.collect(
        Store(spark, store), read_parquet(spark, pages, schemas.SEARCH_PAGES), rules_df
    )


def repair(spark: SparkSession, store: str, pages: str, site_rules: str) -> None:
    """Reparse ingested pages whose site rule stopped matching, and print the inferred selectors."""
    rules_df = read_parquet(spark, site_rules, schemas.SITE_RULES)
    parsed_df = repair_log(
        Store(spark, store), read_parquet(spark, pages, schemas.SEARCH_PAGES), rules_df
    )
    for site, price, airline, count in (
        parsed_df.groupBy(*parsed_df.columns[1:])
        .count()
        .orderBy("site")
        .toLocalIterator()
    ):
        print(f"{site}: {count} pages read with {price} and {airline}")


def digest(
    spark: SparkSession,
    store: str,
    log: str | None = None,
    today: date | None = None,
    show: bool = False,
) -> None:
    """Build the daily digest from the given log (default: the store's log) and write it to the digest outbox."""
    today = today or utc_today()
    digest_df = reports.publish_digest(
        Store(spark, store), open_horizon(spark, log or store, today), today
    )
    if show:
        for row in (
            digest_df.orderBy(section_sort_key(), "position")
            .select("line")
            .toLocalIterator()
        ):
            print(row.line)


def analyse(spark: SparkSession, log: str, out: str) -> None:
    """Write price ranges, the no-results report and chart data."""
    reports.analyse(open_log(spark, log), out)


def import_csv(spark: SparkSession, store: str, files: str) -> None:
    """Import CSV exports and collector logs into the store's log, and print record counts by outcome."""
    for outcome, record_count in interchange.load_csv_folder(
        Store(spark, store), files
    ).items():
        print(f"{outcome}: {record_count}")


def export_csv(spark: SparkSession, log: str, out: str) -> None:
    """Export a log as CSV."""
    write_csv_log(open_log(spark, log), out)


def import_state(spark: SparkSession, store: str, files: str) -> None:
    """Upsert JSON state files into the store's signal state."""
    target_store = Store(spark, store)
    interchange.import_state_files(
        target_store, files, target_store.new_folder("quarantine")
    )


def export_state(spark: SparkSession, store: str, out: str) -> None:
    """Export the store's signal state as JSON files."""
    write_state_files(Store(spark, store).read(SIGNAL_STATE), out)


def compact(spark: SparkSession, store: str, today: date | None = None) -> None:
    """Compact the store's append-only tables and archive departed flights."""
    compact_log(Store(spark, store), today or utc_today())
    compact_run_tables(Store(spark, store))


def list_unused(spark: SparkSession, store: str) -> None:
    """Print the store's unreferenced directories so that a retention policy can remove them."""
    for folder in Store(spark, store).snapshot().unused_folders():
        print(folder)


def watch_pages(
    spark: SparkSession,
    store: str,
    inbox: str,
    site_rules: str,
    every: str | None = None,
    no_alerts: bool = False,
) -> None:
    """Run the streaming collector on incoming page files, or ingestion only with --no-alerts."""
    start_query = start_ingest if no_alerts else start_collector
    pages_df = read_parquet_stream(spark, inbox, schemas.SEARCH_PAGES)
    rules_df = read_parquet(spark, site_rules, schemas.SITE_RULES)
    start_query(pages_df, Store(spark, store), rules_df, every=every).awaitTermination()


def watch_log(
    spark: SparkSession,
    store: str,
    inbox: str,
    view: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> None:
    """Stream log files into one view: drop_alerts, buy_signals, current_fares, sellouts, route_lows or digest."""
    start_fn_by_view = {
        "drop_alerts": alerts.start_drop_alerts,
        "buy_signals": alerts.start_buy_signals,
        "current_fares": views.start_current_fares,
        "sellouts": views.start_sellouts,
        "route_lows": views.start_route_lows,
        "digest": partial(start_digest, today=utc_today),
    }
    if view not in start_fn_by_view:
        raise SystemExit(f"--view must be one of {', '.join(start_fn_by_view)}")
    log_df = read_parquet_stream(spark, inbox, schemas.PRICE_LOG, max_bytes)
    start_fn_by_view[view](log_df, Store(spark, store), every=every).awaitTermination()


def watch_health(
    spark: SparkSession,
    store: str,
    log_inbox: str,
    error_inbox: str,
    every: str | None = None,
) -> None:
    """Maintain per-run health metrics from incoming log and error files."""
    log_df = read_parquet_stream(spark, log_inbox, schemas.PRICE_LOG)
    errors_df = read_parquet_stream(spark, error_inbox, schemas.SEARCH_ERRORS)
    views.start_run_health(
        log_df, errors_df, Store(spark, store), every
    ).awaitTermination()


def watch_chat(
    spark: SparkSession,
    store: str,
    inbox: str,
    log: str,
    chat_id: str,
    every: str | None = None,
) -> None:
    """Write replies to incoming chat commands, using the latest log data at the time they arrive."""

    def build_latest_digest() -> DataFrame:
        return daily_digest(
            open_horizon(spark, log, today := utc_today()), today, brief=True
        )

    updates_df = read_parquet_stream(spark, inbox, schemas.CHAT_UPDATES)
    start_chat_replies(
        updates_df, Store(spark, store), chat_id, build_latest_digest, every
    ).awaitTermination()


def query(spark: SparkSession, name: str, tables: str, out: str | None = None) -> None:
    """Run a predefined query, such as digests.route_digest, and write the result or show its first rows."""
    module_name, _, function_name = name.partition(".")
    query_fn = getattr(import_module(f"farelens.plans.{module_name}"), function_name)
    if not out:
        query_fn(spark, tables).show(truncate=60)
        return
    if Location(spark, out).exists():
        raise SystemExit(f"{out} exists already")
    # Tables and models persisted by the query go in `_stored`, which Spark skips when reading the result.
    output_kwargs = (
        {"out": f"{out}/_stored"}
        if "out" in inspect.signature(query_fn).parameters
        else {}
    )
    query_fn(spark, tables, **output_kwargs).write.mode("append").parquet(out)


COMMANDS: list[Callable[..., None]] = [
    plan,
    adopt,
    collect,
    repair,
    digest,
    analyse,
    import_csv,
    export_csv,
    import_state,
    export_state,
    compact,
    list_unused,
    watch_pages,
    watch_log,
    watch_health,
    watch_chat,
    query,
]
_OPTION_PARSERS = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    int | None: int,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `COMMANDS` and one option per parameter after `spark`."""
    parser = argparse.ArgumentParser(prog="farelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{param.name.replace('_', '-')}"
            if param.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                converter = _OPTION_PARSERS.get(param.annotation, str)
                subparser.add_argument(
                    flag, type=converter, required=param.default is param.empty
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("farelens").setLevel(logging.INFO)
    options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )
