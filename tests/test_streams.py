"""Test late data, redelivery and failure recovery. See `test_against_sql` for stream results on the sample tables."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from farelens import schemas
from farelens.jobs import tables
from farelens.jobs.reports import read_digest
from farelens.operators.digest import daily_digest
from farelens.sources.store import Transaction
from farelens.streaming import alerts, digest, views
from farelens.streaming.replay import replay
from farelens.streaming.runner import read_parquet_stream
from tests.helpers import (
    DEFAULT_SERIES,
    TODAY,
    PatchedStore,
    day,
    empty,
    make_df,
    at_hour,
    make_price_log,
    offer,
    values,
)


def make_batches(spark, *batches):
    row_seqs = iter(range(1_000))
    return [
        make_price_log(spark, [{**row, "row_seq": next(row_seqs)} for row in batch])
        for batch in batches
    ]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_restart(spark, store, tmp_path, published):
    input_dir = str(tmp_path / "inbox")

    def run_stream(target_store):
        views.start_route_lows(
            read_parquet_stream(spark, input_dir, schemas.PRICE_LOG), target_store
        ).awaitTermination()

    def failing_publish(txn):
        if published:
            Transaction.publish(txn)
        raise OSError("stopped")

    make_price_log(spark, [offer(0, 10)]).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException):
        run_stream(PatchedStore(store, publish=failing_publish))
    make_price_log(spark, [offer(-1, 20)]).write.mode("append").parquet(input_dir)
    run_stream(store)
    assert values(
        store.read(tables.ROUTE_LOWS), "window_start", "offers", "mean_price"
    ) == [
        (at_hour(-24), 1, 20),
        *((at_hour(start), 2, 15) for start in (-18, -12, -6)),
        (at_hour(0), 1, 10),
    ]


def test_late_check_lowers_baseline_without_alerting(spark, store):
    replay(
        alerts.start_drop_alerts,
        store,
        make_batches(
            spark, [offer(5, 100)], [offer(1, 80), offer(6, 79), offer(7, 70)]
        ),
    )
    assert values(store.read(tables.DROP_ALERTS), "price", "baseline") == [(70, 79)]


def test_late_check_is_added_to_history_in_event_time_order(spark, store):
    first_batch = [offer(hour, 100) for hour in (2, 3, 4, 6)]
    replay(
        alerts.start_buy_signals,
        store,
        make_batches(spark, first_batch, [offer(5, 100), offer(1, 500), offer(7, 100)]),
    )
    assert values(store.read(tables.BUY_SIGNALS), "timestamp_utc", "flat") == [
        (at_hour(7), True)
    ]


def test_current_fares_merge_across_batches_and_are_not_overwritten_by_late_rows(
    spark, store
):
    batches = make_batches(
        spark,
        [offer(5, 9, airline="First")],
        [offer(5, 9), offer(1, 2), empty(3), empty(0, site="b")],
    )
    replay(views.start_current_fares, store, batches)
    assert values(
        store.read(tables.CURRENT_FARES),
        "checked_at",
        "offers",
        "price",
        "airline",
        "best_price",
    ) == [
        (at_hour(0), 0, None, None, None),
        (at_hour(5), 2, 9, "First", 2),
    ]


def test_late_prices_update_or_clear_sellouts(spark, store):
    first_batch = [
        empty(1),
        empty(3),
        empty(4),
        offer(0, 5, site="b"),
        empty(1, site="b"),
    ]
    replay(
        views.start_sellouts,
        store,
        make_batches(
            spark, first_batch, [offer(2, 7), empty(4), offer(2, 5, site="b")]
        ),
    )
    assert values(
        store.read(tables.SELLOUTS), "last_price", "gone_since", "empty_checks"
    ) == [(7, at_hour(3), 2)]


def test_late_prices_clear_run_health_warning(spark, store):
    failures = [
        {
            **DEFAULT_SERIES,
            "search_seq": hour,
            "timestamp_utc": at_hour(hour),
            "error": "",
        }
        for hour in (0, 1)
    ]
    error_batches = [
        make_df(spark, schemas.SEARCH_ERRORS, rows) for rows in (failures, [])
    ]
    replay(
        views.start_run_health,
        store,
        make_batches(spark, [empty(1)], [offer(0, 5)]),
        error_batches,
    )
    assert values(store.read(tables.RUN_HEALTH), "timestamp_utc", "warn") == [
        (at_hour(0), False),
        (at_hour(1), True),
    ]


def test_late_rows_are_aggregated_into_event_time_windows(spark, store):
    replay(
        views.start_route_lows,
        store,
        make_batches(spark, [offer(2000, 9)], [offer(0, 1), offer(1999, 5)]),
    )
    assert (
        values(store.read(tables.ROUTE_LOWS), "min_price", "mean_price")
        == [(1, 1)] * 4 + [(5, 7)] * 4
    )


@pytest.mark.parametrize(
    ("start", "table", "files", "alerted"),
    [
        (
            alerts.start_drop_alerts,
            tables.DROP_ALERTS,
            [[offer(0, 100), offer(1, 99)], [offer(1, 80)]],
            [80],
        ),
        (
            alerts.start_buy_signals,
            tables.BUY_SIGNALS,
            [[offer(hour, 100) for hour in range(5)], [offer(3, 100)]],
            [],
        ),
    ],
)
def test_alert_streams_reject_max_bytes_and_process_multi_file_checks_in_one_batch(
    spark, store, tmp_path, start, table, files, alerted
):
    input_dir = str(tmp_path / "inbox")
    for df in make_batches(spark, *files):
        df.coalesce(1).write.mode("append").parquet(input_dir)
    with pytest.raises(ValueError, match="max_bytes"):
        start(
            read_parquet_stream(spark, input_dir, schemas.PRICE_LOG, max_bytes=1), store
        )
    start(
        read_parquet_stream(spark, input_dir, schemas.PRICE_LOG), store
    ).awaitTermination()
    assert values(store.read(table), "price") == alerted


@pytest.mark.parametrize(
    ("start", "state"),
    [
        (alerts.start_drop_alerts, tables.DROP_STATE),
        (alerts.start_buy_signals, tables.BUY_STATE),
        (views.start_current_fares, tables.CURRENT_FARES),
        (views.start_sellouts, tables.SALE_EVIDENCE),
    ],
)
def test_batch_writes_state_only_for_affected_series(spark, store, start, state):
    replay(
        start,
        store,
        make_batches(
            spark,
            [offer(0, 5, site=site) for site in "abcdef"],
            [offer(1, 4, site="c")],
        ),
    )
    assert values(spark.read.parquet(store.snapshot().folders(state)[-1]), "site") == [
        "c"
    ]
    assert set(values(store.read(state), "site")) == set("abcdef")
    assert store.snapshot().unused_folders() == []


def test_digest_removes_stale_lines(spark, store):
    days = iter([day(0), day(0), day(1)])
    batches = make_batches(
        spark,
        [empty(0)],
        [offer(0, 5, flight_date=day(-1))],
        [offer(1, 7, flight_date=day(21))],
    )
    replay(digest.start_digest, store, batches, today=lambda: next(days))
    assert values(read_digest(store, day(0)), "section") == ["no_flights"]
    assert ("by_route", 7) in values(read_digest(store, day(1)), "section", "price")


def update(update_id, text, chat_id=7):
    """Build a synthetic chat update row."""
    return (
        update_id,
        at_hour(0),
        json.dumps({"message": {"chat": {"id": chat_id}, "text": text}}),
    )


def test_bot_reports_digest_failure_and_continues(spark, store):
    def failing_digest():
        return daily_digest(make_price_log(spark, []), TODAY).filter(
            "raise_error('log <gone>') IS NULL"
        )

    deliveries = [[update(1, "/check")], [update(1, "/check"), update(2, "/help")]]
    batches = [make_df(spark, schemas.CHAT_UPDATES, rows) for rows in deliveries]
    replay(digest.start_chat_replies, store, batches, chat_id=7, digest=failing_digest)
    replies = dict(values(store.read(tables.CHAT_REPLIES), "kind", "reply"))
    assert values(store.read(tables.CHAT_REPLIES), "update_id", "kind") == [
        (1, "error"),
        (1, "wait"),
        (2, "help"),
    ]
    assert "log &lt;gone&gt;" in replies["error"]
