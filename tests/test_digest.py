from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from farelens.jobs.reports import backfill_digests, publish_digest
from farelens.jobs.tables import DIGEST_HISTORY, DIGEST_OUTBOX
from farelens.operators.digest import (
    Horizon,
    daily_digest,
    rank_routes_by_median_price,
    rank_weekdays_by_mean_price,
)
from farelens.operators.trends import compute_trend_and_floor
from tests.helpers import TODAY, day, empty, make_price_log, offer, values

# Each case: a flight's price history and the expected (trend, low, floor_index, checks_since_low).
TREND_CASES = [
    ([100] * 5, ("insufficient", None, None, None)),
    ([100] * 3 + [97] * 3, ("down", 97, 5, 0)),
    ([100] * 3 + [98] * 3, ("flat", 98, 5, 0)),
    ([100] * 3 + [102] * 3, ("flat", 100, 2, 3)),
    ([100] * 3 + [103] * 3, ("up", 100, 2, 3)),
    ([5, 9, 5, 9, 9, 9], ("up", 5, 2, 3)),
    ([1] + [100] * 6, ("flat", 1, 0, 6)),
]


def test_trend_and_floor(spark):
    rows = [
        offer(hour, price, origin=str(n))
        for n, case in enumerate(TREND_CASES)
        for hour, price in enumerate(case[0])
    ]
    actual = values(
        compute_trend_and_floor(make_price_log(spark, rows)),
        "origin",
        "trend",
        "low",
        "floor_index",
        "checks_since_low",
    )
    assert [row[1:] for row in actual] == [expected for _, expected in TREND_CASES]


@pytest.mark.parametrize(
    ("rows", "section"),
    [
        ([empty(0), offer(1, float("nan"))], "no_prices"),
        (
            [offer(0, 5, flight_date=day(-1)), offer(0, 5, flight_date=day(21))],
            "no_flights",
        ),
    ],
)
def test_digests_without_offers(spark, rows, section):
    assert values(
        daily_digest(make_price_log(spark, rows), TODAY), "section", "position", "n"
    ) == [(section, 1, None)]


def test_skips_rankings_for_single_route_with_two_dates(spark, store):
    log_df = make_price_log(
        spark,
        [
            offer(0, 1234567.4, airline="<A>"),
            empty(1),
            offer(0, 2e6, flight_date=day(20)),
        ],
    )
    assert rank_routes_by_median_price(Horizon.of(log_df, TODAY)).isEmpty()
    assert rank_weekdays_by_mean_price(Horizon.of(log_df, TODAY)).isEmpty()

    publish_digest(store, log_df, TODAY)
    (folder,) = store.snapshot().folders(DIGEST_OUTBOX)
    files = sorted(Path(urlparse(folder).path).glob("*.parquet"))
    lines = [line for file in files for line in pq.read_table(file).to_pylist()]
    assert [line["section"] for line in lines] == [
        "count",
        "next_days",
        "cheapest_now",
        "by_route",
        "too_few_dates",
    ]
    assert "1,234,567 IRT</b> with &lt;A&gt;" in lines[2]["line"]
    assert lines[-1]["n"] == 2


def test_backfill_overwrites_only_the_requested_date(spark, store):
    backfill_digests(store, make_price_log(spark, [offer(0, 10)]), day(-2), day(0))
    backfill_digests(
        store, make_price_log(spark, [offer(0, 7, origin="CCC")]), day(-1), day(-1)
    )
    history = values(store.read(DIGEST_HISTORY), "digest_date", "price")
    assert history == [(day(-2), 10), (day(-1), 7), (day(0), 10)]


def test_log_is_scanned_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        offer(hour, 9 + hour, origin=origin, flight_date=day(hour % 3))
        for hour in range(9)
        for origin in "AB"
    ]
    log_df = make_price_log(spark, rows)
    digest_df = daily_digest(log_df.mapInArrow(count_rows, log_df.schema), TODAY)
    assert {"next_days", "by_route", "medians", "weekdays"} <= set(
        values(digest_df, "section")
    )
    assert rows_read.value == 18
