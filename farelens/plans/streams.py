"""Backfill the streaming queries from stored tables.

With one batch, a stream reads directly from its source tables; this is the default wherever arrival order does not
matter. When `num_batches` is greater than one, the input is split into that many batches, and the stream is stopped
and restarted from its persisted state between them. Each query returns the stream's stored output.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.jobs import tables
from farelens.jobs.log import open_horizon
from farelens.jobs.reports import read_digest
from farelens.operators.digest import daily_digest
from farelens.operators.outbox import MESSAGE_COLUMNS
from farelens.operators.pages import PAGE_ROW_COLUMNS
from farelens.plans.common import (
    create_collector_store,
    create_log_store,
    create_output_store,
    read_pages_and_rules,
)
from farelens.plans.defaults import CHAT_ID, TODAY
from farelens.schemas import INPUT_TABLES
from farelens.sources.store import Store
from farelens.sources.tables import read_table, table_path
from farelens.streaming import alerts, collector, digest, views
from farelens.streaming.replay import split_into_batches, replay, split_log_by_check
from farelens.streaming.runner import read_parquet_stream

_ARRIVAL_ORDER = {
    "price_log": "row_seq",
    "search_pages": "search_seq",
    "search_errors": "search_seq",
    "chat_updates": "received_at",
}


def stream_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 1, out: str | None = None
) -> DataFrame:
    """Stream the search pages into an empty price log."""
    store = create_output_store(spark, out)
    rules_df = read_table(spark, data_dir, "site_rules")
    _run_stream_to_completion(
        collector.start_ingest,
        store,
        data_dir,
        num_batches,
        "search_pages",
        site_rules=rules_df,
    )
    return store.read(tables.LOG).select(*PAGE_ROW_COLUMNS)


def stream_collect_and_alert(
    spark: SparkSession, data_dir: str, num_batches: int = 2, out: str | None = None
) -> DataFrame:
    """Stream the search pages through the collector in timestamp order, without splitting a run across batches."""
    store = create_collector_store(spark, data_dir, out)
    pages_df, rules_df = read_pages_and_rules(spark, data_dir)
    replay(
        collector.start_collector,
        store,
        split_into_batches(pages_df, "timestamp_utc", num_batches),
        site_rules=rules_df,
    )
    return store.read(tables.OUTBOX).select(*MESSAGE_COLUMNS)


def stream_drop_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = 2, out: str | None = None
) -> DataFrame:
    """Replay the logged checks as a stream and return the resulting price drop alerts."""
    store = create_output_store(spark, out)
    replay(
        alerts.start_drop_alerts,
        store,
        split_log_by_check(read_table(spark, data_dir, "price_log"), num_batches),
    )
    return store.read(tables.DROP_ALERTS)


def stream_buy_signals(
    spark: SparkSession, data_dir: str, num_batches: int = 2, out: str | None = None
) -> DataFrame:
    """Replay the logged checks as a stream and return the resulting buy signals."""
    store = create_output_store(spark, out)
    replay(
        alerts.start_buy_signals,
        store,
        split_log_by_check(read_table(spark, data_dir, "price_log"), num_batches),
    )
    return store.read(tables.BUY_SIGNALS)


def stream_digest(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    num_batches: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Refresh the digest from the price log stream and return the final version."""
    store = create_output_store(spark, out)
    _run_stream_to_completion(
        digest.start_digest,
        store,
        data_dir,
        num_batches,
        "price_log",
        today=lambda: today,
    )
    return read_digest(store, today)


def stream_chat_replies(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    chat_id: int = CHAT_ID,
    num_batches: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Stream the chat commands and return the bot's replies."""
    store = create_output_store(spark, out)
    build_digest = _make_digest_builder(spark, table_path(data_dir, "price_log"), today)
    _run_stream_to_completion(
        digest.start_chat_replies,
        store,
        data_dir,
        num_batches,
        "chat_updates",
        chat_id=chat_id,
        digest=build_digest,
    )
    return store.read(tables.CHAT_REPLIES).drop("digest_id", "received_at")


def stream_chat_outage(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    chat_id: int = CHAT_ID,
    outage: tuple[datetime, datetime] = (
        datetime(2025, 2, 20, tzinfo=UTC),
        datetime(2025, 3, 1, tzinfo=UTC),
    ),
    out: str | None = None,
) -> DataFrame:
    """Simulate an outage that makes the price log unreadable for some commands, and return the bot's replies.

    For the outage batch, the log's latest version references a missing directory. The log is then rolled back to the
    previous version.
    """
    store = create_output_store(spark, out)
    log_store = create_log_store(spark, data_dir, None)
    updates_df = read_table(spark, data_dir, "chat_updates")
    inbox_dir = f"{store.root}/_inbox"
    outage_started, outage_ended = (
        F.col("received_at") >= timestamp for timestamp in outage
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df.write.mode("append").parquet(inbox_dir)
        stream_df = read_parquet_stream(spark, inbox_dir, INPUT_TABLES["chat_updates"])
        digest.start_chat_replies(
            stream_df,
            store,
            chat_id,
            _make_digest_builder(spark, log_store.root, today),
        ).awaitTermination()

    process_batch(updates_df.filter(~outage_started))
    with log_store.update() as txn:
        txn.adopt(tables.LOG, log_store.new_folder("lost"))
    process_batch(updates_df.filter(outage_started & ~outage_ended))
    log_store.manifest(txn.version + 2).create_text(
        log_store.manifest(txn.version).read_text()
    )
    process_batch(updates_df.filter(outage_ended))
    return store.read(tables.CHAT_REPLIES).drop("digest_id", "received_at")


def stream_current_fares(
    spark: SparkSession, data_dir: str, num_batches: int = 1, out: str | None = None
) -> DataFrame:
    """Return the latest state of each series."""
    store = create_output_store(spark, out)
    _run_stream_to_completion(
        views.start_current_fares, store, data_dir, num_batches, "price_log"
    )
    return store.read(tables.CURRENT_FARES).drop("row_seq")


def stream_run_health(
    spark: SparkSession, data_dir: str, num_batches: int = 1, out: str | None = None
) -> DataFrame:
    """Compute health metrics for each run from the price log and search error streams."""
    store = create_output_store(spark, out)
    _run_stream_to_completion(
        views.start_run_health,
        store,
        data_dir,
        num_batches,
        "price_log",
        "search_errors",
    )
    return store.read(tables.RUN_HEALTH)


def stream_sellouts(
    spark: SparkSession, data_dir: str, num_batches: int = 1, out: str | None = None
) -> DataFrame:
    """Return the series that previously had offers and now have no results."""
    store = create_output_store(spark, out)
    _run_stream_to_completion(
        views.start_sellouts, store, data_dir, num_batches, "price_log"
    )
    return store.read(tables.SELLOUTS)


def stream_route_lows(
    spark: SparkSession, data_dir: str, num_batches: int = 1, out: str | None = None
) -> DataFrame:
    """Compute the minimum and mean fare per route over sliding 24-hour windows."""
    store = create_output_store(spark, out)
    _run_stream_to_completion(
        views.start_route_lows, store, data_dir, num_batches, "price_log"
    )
    return store.read(tables.ROUTE_LOWS)


def _make_digest_builder(
    spark: SparkSession, log_path: str, today: date
) -> Callable[[], DataFrame]:
    return lambda: daily_digest(open_horizon(spark, log_path, today), today, brief=True)


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    store: Store,
    data_dir: str,
    num_batches: int,
    *table_names: str,
    **options: object,
) -> None:
    """Run a streaming query until it has processed all rows in the given input tables."""
    if num_batches == 1:
        stream_dfs = (
            read_parquet_stream(
                store.spark, table_path(data_dir, name), INPUT_TABLES[name]
            )
            for name in table_names
        )
        start_query(*stream_dfs, store, **options).awaitTermination()
    else:
        input_batches = (
            split_into_batches(
                read_table(store.spark, data_dir, name),
                _ARRIVAL_ORDER[name],
                num_batches,
            )
            for name in table_names
        )
        replay(start_query, store, *input_batches, **options)
