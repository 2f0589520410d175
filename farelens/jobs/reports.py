"""Jobs that publish digests and analyses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.jobs.tables import DIGEST_HISTORY, DIGEST_OUTBOX
from farelens.operators.digest import daily_digest, section_sort_key
from farelens.operators.history import (
    build_chart_points,
    get_no_results_lead_times,
    get_price_ranges,
    series_summary,
)
from farelens.operators.past_digests import backfill_daily_digests
from farelens.operators.quality import summarize_audit, suspect_rows
from farelens.rules import DIGEST_RULES, DigestRules
from farelens.sources.scratch import scratch_scope
from farelens.sources.store import Store, Transaction
from farelens.sources.tables import write_parquet


def publish_digest(
    store: Store, log: DataFrame, today: date, rules: DigestRules = DIGEST_RULES
) -> DataFrame:
    """Write the daily digest to the digest outbox, overwriting any existing one for that date, and return it."""
    with scratch_scope(store.spark), store.update() as txn:
        stage_digest(txn, daily_digest(log, today, rules), today)
    return read_digest(store, today)


def stage_digest(txn: Transaction, lines: DataFrame, today: date) -> None:
    """Stage `lines` to replace the digest for `today`, sorted in display order."""
    key_cols = aliased_columns(digest_date=F.lit(today), section_no=section_sort_key())
    partitioned = lines.select("*", *key_cols).repartitionByRange(
        *DIGEST_OUTBOX.sorted_by
    )
    txn.replace(DIGEST_OUTBOX, partitioned, [today.isoformat()])


def read_digest(store: Store, today: date) -> DataFrame:
    return store.read(DIGEST_OUTBOX, [today.isoformat()]).drop(
        "digest_date", "section_no"
    )


def backfill_digests(
    store: Store,
    log: DataFrame,
    start: date,
    end: date,
    rules: DigestRules = DIGEST_RULES,
) -> None:
    """Rebuild the digest history from `start` to `end` inclusive, leaving other dates unchanged."""
    dates = [
        (start + timedelta(days=offset)).isoformat()
        for offset in range((end - start).days + 1)
    ]
    with scratch_scope(store.spark), store.update() as txn:
        digests = backfill_daily_digests(log, start, end, rules=rules)
        txn.replace(DIGEST_HISTORY, digests.hint("rebalance", "digest_date"), dates)


def analyse(log: DataFrame, out: str) -> DataFrame:
    """Write the price ranges, the no-results report and the chart data under `out`; return the series summary."""
    summary = write_parquet(series_summary(log), f"{out}/series")
    write_parquet(get_price_ranges(summary), f"{out}/price_summary")
    write_parquet(get_no_results_lead_times(summary), f"{out}/no_results")
    write_parquet(build_chart_points(log), f"{out}/charts")
    return summary


def audit(log: DataFrame, review_path: str) -> DataFrame:
    """Write suspect rows to `review_path` and return their counts. The log is not modified."""
    return summarize_audit(write_parquet(suspect_rows(log), review_path), log)
