"""End-to-end collector job: process pages into log rows, outbox messages and signal state.

All outputs of a batch are committed atomically. A signal is therefore never recorded as sent without its message,
an interrupted batch can be retried, and replaying a batch is a no-op. Submit each run in a single batch,
because its health and cheapest prices are evaluated on arrival.

The collector stores a few recent checks per series, and a batch reads, evaluates and writes only those of its own
series. The log is read once per flight date, and after that only for series with late-arriving checks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.jobs.ingest import Ingested, stage_ingest
from farelens.jobs.log import LAST_ROW_SEQ, whole_log
from farelens.jobs.tables import FAILURE_REPORT, OUTBOX, RECENT_CHECKS, SIGNAL_STATE
from farelens.operators.health import sample_run_errors
from farelens.operators.joins import skew_join
from farelens.operators.ordering import Ordering
from farelens.operators.outbox import (
    compact_history,
    build_full_history,
    build_history_since,
    get_latest_signal_state,
    build_run_messages,
)
from farelens.rules import ALERT_RULES, AlertRules
from farelens.schemas import SERIES_KEY
from farelens.sources.scratch import materialize, scratch_scope
from farelens.sources.store import Snapshot, Store, Transaction

# Marks with this prefix identify the flight dates whose recent checks are complete.
_COMPACTED_PREFIX = "condensed_"


def collect(
    store: Store,
    pages: DataFrame,
    site_rules: DataFrame,
    rules: AlertRules = ALERT_RULES,
) -> None:
    """Process one batch of pages. Messages are written to the outbox for a downstream consumer to send."""
    with scratch_scope(store.spark), store.update() as txn:
        stage_batch(txn, pages, site_rules, rules)


def stage_batch(
    txn: Transaction,
    pages: DataFrame,
    site_rules: DataFrame,
    rules: AlertRules = ALERT_RULES,
) -> None:
    """Stage all outputs for a batch of pages in the transaction."""
    prev_row_seq = txn.marks.get(LAST_ROW_SEQ, 0)
    batch = stage_ingest(txn, pages, site_rules)
    if batch is None:
        return
    history = materialize(
        _load_check_history(
            txn, batch, _register_new_dates(txn, batch, prev_row_seq, rules), rules
        ),
        "history",
    )
    ordering = Ordering.by_run(history)
    recent_agg = aliased_columns(
        recent="collect_list(struct(timestamp_utc, price, checks))"
    )
    txn.upsert(
        RECENT_CHECKS,
        compact_history(history, ordering, rules).groupBy(*SERIES_KEY).agg(*recent_agg),
    )

    sent_signals = txn.lookup(SIGNAL_STATE, batch.rows)
    messages = build_run_messages(
        history, ordering, batch.rows, batch.errors, sent_signals, rules
    )
    existing_messages = txn.read(OUTBOX).filter(
        F.col("timestamp_utc") >= batch.first_run
    )
    appended_messages = txn.append(
        OUTBOX, _assign_message_ids(messages, existing_messages)
    )
    txn.upsert(
        SIGNAL_STATE,
        get_latest_signal_state(appended_messages).withColumn("file_id", F.lit(None)),
    )
    txn.append(FAILURE_REPORT, sample_run_errors(batch.errors))


def run_totals(snapshot: Snapshot, runs: DataFrame) -> DataFrame:
    """Count the log rows and messages that the collector has stored for each `timestamp_utc` in `runs`."""
    log_rows = (
        whole_log(snapshot)
        .filter("search_seq IS NOT NULL")
        .select("timestamp_utc", "row_seq", "price")
    )
    events = runs.select("timestamp_utc", *aliased_columns(asked="true"))
    for df in (log_rows, snapshot.read(OUTBOX).select("timestamp_utc", "kind")):
        events = events.unionByName(df, allowMissingColumns=True)
    counts = aliased_columns(
        asked="bool_or(asked)",
        logged_rows="count(row_seq)",
        offers="count(price)",
        drops="count_if(kind = 'drop')",
        buys="count_if(kind = 'buy')",
        warnings="count_if(kind = 'health')",
    )
    return events.groupBy("timestamp_utc").agg(*counts).filter("asked").drop("asked")


def _register_new_dates(
    txn: Transaction, batch: Ingested, prev_row_seq: int, rules: AlertRules
) -> list[date]:
    """Return the batch's flight dates that have no recent checks yet, and mark them as tracked.

    All date marks are invalidated if another writer has changed the log or the rules need a longer lookback.
    """
    marks = txn.marks
    marks_valid = (
        marks.get("recent_log_end") == prev_row_seq
        and marks["recent_depth"] >= rules.min_checks
    )
    cutoff = f"{_COMPACTED_PREFIX}{min(batch.flight_dates[0], batch.first_run.date())}"
    for key in [
        key
        for key in marks
        if key.startswith(_COMPACTED_PREFIX) and (key < cutoff or not marks_valid)
    ]:
        del marks[key]
    new_dates = [
        day for day in batch.flight_dates if f"{_COMPACTED_PREFIX}{day}" not in marks
    ]
    marks.update({f"{_COMPACTED_PREFIX}{day}": 1 for day in new_dates})
    marks.update(recent_log_end=marks[LAST_ROW_SEQ], recent_depth=rules.min_checks)
    return new_dates


def _load_check_history(
    txn: Transaction, batch: Ingested, new_dates: list[date], rules: AlertRules
) -> DataFrame:
    """Load existing and new checks for the batch's series and for all other series on `new_dates`."""
    log = whole_log(txn, new_dates)
    history = (
        build_history_since(log, batch.first_run, rules)
        if new_dates
        else build_full_history(log)
    )
    if len(new_dates) == len(batch.flight_dates):
        return history
    new_checks = materialize(
        build_full_history(batch.rows.filter(~F.col("flight_date").isin(new_dates))),
        "new-checks",
    )
    state = materialize(txn.lookup(RECENT_CHECKS, new_checks), "known-checks")
    late_checks = skew_join(new_checks, state, SERIES_KEY).filter(
        "timestamp_utc <= array_max(recent.timestamp_utc)"
    )
    late_series = late_checks.select(*SERIES_KEY).distinct()
    merged = state.select(*SERIES_KEY, F.inline("recent")).unionByName(new_checks)
    if late_dates := late_series.agg(F.collect_set("flight_date")).first()[0]:
        reloaded = skew_join(
            build_full_history(whole_log(txn, late_dates)),
            late_series,
            SERIES_KEY,
            "left_semi",
        )
        merged = skew_join(merged, late_series, SERIES_KEY, "left_anti").unionByName(
            reloaded
        )
    return history.unionByName(merged)


def _assign_message_ids(messages: DataFrame, outbox: DataFrame) -> DataFrame:
    """Assign message ids. Messages from late-arriving pages are positioned after their run's existing messages."""
    offsets = outbox.groupBy("timestamp_utc").agg(
        *aliased_columns(taken="max(position)")
    )
    numbered = skew_join(messages, offsets, ["timestamp_utc"], "left")
    numbered = numbered.withColumn("position", F.expr("position + coalesce(taken, 0)"))
    return numbered.withColumn(
        "message_id",
        F.expr("sha2(concat_ws('|', unix_micros(timestamp_utc), position), 256)"),
    )
