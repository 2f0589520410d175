"""Run ingestion or the full collector on a stream of pages. Each micro-batch is passed to the batch job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelens.jobs.collector import stage_batch
from farelens.jobs.ingest import stage_ingest
from farelens.rules import ALERT_RULES, AlertRules
from farelens.sources.store import Store, Transaction
from farelens.streaming.runner import start_stream, require_complete_checks


def start_ingest(
    pages: DataFrame, store: Store, site_rules: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming pages to the log, tolerating duplicate and out-of-order pages."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stage_ingest(txn, batch_df, site_rules)

    return start_stream("ingest", pages, store, process_batch, every)


def start_collector(
    pages: DataFrame,
    store: Store,
    site_rules: DataFrame,
    rules: AlertRules = ALERT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming runs to the log and generate their messages. A run must not span micro-batches."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stage_batch(txn, batch_df, site_rules, rules)

    return start_stream(
        "collector", require_complete_checks(pages), store, process_batch, every
    )
