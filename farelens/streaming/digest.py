"""Update the digest incrementally from the log stream and serve it in response to chat commands."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.columns import aliased_columns
from farelens.jobs.reports import stage_digest
from farelens.jobs.tables import (
    CHAT_DIGESTS,
    CHAT_REPLIES,
    HORIZON_CURRENT,
    HORIZON_FARES,
    HORIZON_HISTORY,
)
from farelens.operators.chat import commands, build_replies
from farelens.operators.checks import (
    check_prices,
    current_offers,
    filter_departure_window,
    offers,
)
from farelens.operators.digest import (
    DIGEST_SCHEMA,
    Horizon,
    build_digest_lines,
    build_empty_digest,
)
from farelens.rules import DIGEST_RULES, DigestRules
from farelens.schemas import FLIGHT_KEY, OFFER_COLUMNS
from farelens.sources.scratch import materialize
from farelens.sources.store import Store, Transaction
from farelens.sources.tables import create_empty_df
from farelens.streaming.runner import start_stream

EVER_PRICED = "ever_priced"
LAST_UPDATE_ID = "last_update_id"
LAST_CLEANUP_DATE = "history_tidied_on"


def start_digest(
    log: DataFrame,
    store: Store,
    today: Callable[[], date],
    rules: DigestRules = DIGEST_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Replace the stored digest for `today()` after each micro-batch.

    Instead of raw rows, three summaries of upcoming flights are stored: current offers, offer counts per price
    and the lowest price per run. They merge exactly regardless of arrival order.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        digest_date = today()
        if not txn.marks.get(EVER_PRICED):
            txn.marks[EVER_PRICED] = int(not batch_df.isEmpty())
        _merge_summaries(txn, batch_df, digest_date)
        current_df, fares_df, history_df = (
            filter_departure_window(txn.read(table), digest_date, rules.horizon_days)
            for table in _SUMMARY_AGGREGATORS
        )
        lines_df = build_digest_lines(
            Horizon(
                digest_date, rules, current_offers(current_df), fares_df, history_df
            )
        )
        if lines_df is None:
            lines_df = build_empty_digest(
                store.spark, bool(txn.marks[EVER_PRICED]), rules
            )
        stage_digest(txn, lines_df, digest_date)

    return start_stream(
        "digest", offers(log).select(*OFFER_COLUMNS), store, process_batch, every
    )


def start_chat_replies(
    updates: DataFrame,
    store: Store,
    chat_id: int | str,
    digest: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Reply to each command exactly once. Replies are written to an outbox table, not sent.

    `digest` returns the lines for `/check` replies, either computed or stored. It is called at most once per
    micro-batch, and its full output is saved under the replies' `digest_id`. If it fails, that batch's requests
    get an error reply and are not retried, and the stream continues.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        commands_df = materialize(
            _filter_unanswered_requests(txn, batch_df.dropDuplicates(["update_id"])),
            "commands",
        )
        num_commands, num_digest_requests = commands_df.selectExpr(
            "count(*)", "count_if(command = '/check')"
        ).first()
        if not num_commands:
            return
        digest_id = F.lit(txn.version + 1)
        lines_df = create_empty_df(store.spark, DIGEST_SCHEMA)
        error_message = None
        if num_digest_requests:
            metadata_columns = {
                "digest_id": digest_id,
                "received_at": commands_df.agg(F.max("received_at")).scalar(),
            }
            try:
                lines_df = txn.append(
                    CHAT_DIGESTS, digest().withColumns(metadata_columns)
                )
            except Exception as error:
                logging.getLogger(__name__).exception("The digest failed")
                error_message = _summarize_error(error)
        replies_df = build_replies(commands_df, lines_df, error_message).withColumn(
            "digest_id", F.when(F.col("kind") == "digest", digest_id)
        )
        txn.append(CHAT_REPLIES, replies_df)

    return start_stream(
        "chat_replies", commands(updates, chat_id), store, process_batch, every
    )


def _filter_unanswered_requests(txn: Transaction, commands_df: DataFrame) -> DataFrame:
    """Drop answered commands. Update IDs usually increase, so a high-water mark avoids most reads of past replies."""
    min_id, max_id = commands_df.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return commands_df
    high_water_mark = txn.marks.get(LAST_UPDATE_ID, min_id - 1)
    txn.marks[LAST_UPDATE_ID] = max(max_id, high_water_mark)
    if min_id > high_water_mark:
        return commands_df
    return commands_df.join(
        txn.read(CHAT_REPLIES).filter(F.col("update_id") >= min_id),
        "update_id",
        "left_anti",
    )


def _summarize_error(error: Exception) -> str:
    """Return the first line of the error message, using the underlying Java exception if there is one."""
    return (
        str(getattr(error, "java_exception", error)).strip() or type(error).__name__
    ).splitlines()[0]


def _count_fares(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FLIGHT_KEY, "price").agg(
        *aliased_columns(offers="sum(offers)")
    )


_SUMMARY_AGGREGATORS = {
    HORIZON_CURRENT: current_offers,
    HORIZON_FARES: _count_fares,
    HORIZON_HISTORY: partial(check_prices, keys=FLIGHT_KEY),
}


def _merge_summaries(txn: Transaction, offers_df: DataFrame, today: date) -> None:
    """Upsert the batch's aggregates into the summary tables, removing departed flights once a day."""
    is_upcoming = F.col("flight_date") >= today
    is_new_day = (
        txn.marks.get(LAST_CLEANUP_DATE, today.toordinal()) != today.toordinal()
    )
    txn.marks[LAST_CLEANUP_DATE] = today.toordinal()
    for table, aggregate in _SUMMARY_AGGREGATORS.items():
        if is_new_day:
            txn.replace(table, aggregate(txn.read(table).filter(is_upcoming)))
        txn.upsert(
            table,
            aggregate(offers_df.filter(is_upcoming).withColumn("offers", F.lit(1))),
            aggregate,
        )
