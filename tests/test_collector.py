from pathlib import Path
from urllib.parse import urlparse

import pytest
from farelens.jobs.best_prices import merge_best_prices
from farelens.jobs.collector import collect
from farelens.jobs.tables import (
    ERRORS,
    FAILURE_REPORT,
    LOG,
    OUTBOX,
    RECENT_CHECKS,
    SIGNAL_STATE,
)
from farelens.schemas import SEARCH_PAGES, SITE_RULES
from farelens.sources.store import Store, Transaction
from tests.helpers import (
    DEFAULT_SITE_RULE,
    PatchedStore,
    day,
    make_df,
    at_hour,
    make_price_log,
    offer,
    page,
    values,
)


@pytest.fixture
def rules(spark):
    return make_df(spark, SITE_RULES, [DEFAULT_SITE_RULE])


def test_empty_run_writes_nothing(spark, store, rules):
    collect(store, make_df(spark, SEARCH_PAGES, []), rules)
    assert not Path(urlparse(store.root).path).exists()


def test_interrupted_and_replayed_batches_match_uninterrupted_run(
    spark, store, rules, tmp_path
):
    first_batch = [page(hour, hour, ["100"]) for hour in range(6)]
    second_batch = [
        page(6, 6, ["100"]),
        page(7, 7, ["98"], same_day=True),
        page(8, 8, ["101"]),
        page(9, 9, []),
    ]
    second_batch += [page(10 + n, 9, [], error=f"refused {n}") for n in range(7)] + [
        page(20, 10, [])
    ]
    reference_store = Store(spark, str(tmp_path / "undisturbed"))
    collect(
        reference_store, make_df(spark, SEARCH_PAGES, first_batch + second_batch), rules
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    collect(store, make_df(spark, SEARCH_PAGES, first_batch), rules)
    with pytest.raises(KeyboardInterrupt):
        collect(
            PatchedStore(store, upsert=raise_interrupt),
            make_df(spark, SEARCH_PAGES, second_batch),
            rules,
        )
    assert (
        values(store.read(OUTBOX), "price")
        == values(store.read(SIGNAL_STATE), "last_sent_price")
        == [100]
    )
    for batch in (second_batch, first_batch, second_batch):
        collect(Store(spark, store.root), make_df(spark, SEARCH_PAGES, batch), rules)

    for table in (LOG, ERRORS, OUTBOX, SIGNAL_STATE, FAILURE_REPORT):
        assert values(store.read(table)) == values(reference_store.read(table))
    assert values(store.read(OUTBOX), "timestamp_utc", "kind", "price", "failures") == [
        (at_hour(5), "buy", 100, None),
        (at_hour(7), "drop", 98, None),
        (at_hour(8), "buy", 101, None),
        (at_hour(9), "health", None, 7),
    ]
    assert values(store.read(FAILURE_REPORT), "search_seq", "failures") == [
        (n, 7) for n in range(10, 15)
    ]


def restrict_log_reads(store, *flight_dates):
    """Return a patched store that asserts log reads are limited to the given flight dates."""

    def checked_read(transaction, table, periods=None, only=None):
        assert table is not LOG or set(periods) <= {
            flight_date.isoformat() for flight_date in flight_dates
        }
        return Transaction.read(transaction, table, periods, only)

    return PatchedStore(store, read=checked_read)


def test_batch_reads_and_writes_only_affected_series(spark, store, rules):
    keys = [
        {"origin": origin, "flight_date": day(offset)}
        for origin in ("AAA", "CCC")
        for offset in (0, 1, 2)
    ]
    initial_pages = [
        page(10 * hour + n, hour, [100 - hour], **key)
        for hour in (0, 4)
        for n, key in enumerate(keys)
    ]
    collect(store, make_df(spark, SEARCH_PAGES, initial_pages), rules)

    same_day_page = page(60, 5, ["94"], same_day=True, **keys[0])
    late_page = page(61, 2, ["95"], **keys[4])
    collect(
        restrict_log_reads(store, day(1)),
        make_df(spark, SEARCH_PAGES, [same_day_page, late_page]),
        rules,
    )
    assert values(store.read(OUTBOX), "price", "low") == [(94, 96), (95, 100)]
    written_df = spark.read.parquet(store.snapshot().folders(RECENT_CHECKS)[-1])
    assert values(written_df, "origin", "flight_date") == [
        ("AAA", day(0)),
        ("CCC", day(1)),
    ]
    assert store.snapshot().unused_folders() == []


def test_messages_from_late_pages_are_appended_to_their_run(spark, store, rules):
    initial_pages = [page(1, 0, ["100"]), page(2, 0, ["200"], origin="CCC")]
    collect(
        store, make_df(spark, SEARCH_PAGES, [*initial_pages, page(4, 1, ["50"])]), rules
    )
    collect(
        store, make_df(spark, SEARCH_PAGES, [page(3, 1, ["60"], origin="CCC")]), rules
    )
    assert values(store.read(OUTBOX), "position", "price", "low") == [
        (1, 50, 100),
        (2, 60, 200),
    ]
    assert len(set(values(store.read(OUTBOX), "message_id"))) == 2


def test_best_price_merge_is_order_independent_and_idempotent(spark, store):
    columns = ["best_price", "first_seen", "previous_best", "outcome"]
    cheaper_df = make_price_log(spark, [offer(5, 0)])
    assert values(
        merge_best_prices(store, make_price_log(spark, [offer(1, 9)])), *columns
    ) == [(9, at_hour(1), None, "inserted")]
    assert values(merge_best_prices(store, cheaper_df), *columns) == [
        (0, at_hour(5), 9, "lowered")
    ]
    merge_best_prices(store, make_price_log(spark, [offer(3, 0)]))
    assert values(merge_best_prices(store, cheaper_df), *columns) == [
        (0, at_hour(3), 0, "kept")
    ]
