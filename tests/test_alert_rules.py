"""Boundary tests for every alert threshold. Each case uses a separate price series."""

from datetime import timedelta

from farelens.operators.drops import drop_alerts
from farelens.operators.signals import REASONS, buy_signals, compute_series_features
from farelens.rules import AlertRules
from tests.helpers import (
    START,
    empty,
    at_hour,
    make_price_log,
    offer,
    collect_dicts,
    values,
)

# Each case: previous price, offer prices in the next check, expected (price, baseline) of each alert.
PRICE_DROP_CASES = [
    (100, [97, 94, 92, 89, 89], [(94, 100), (89, 94)]),
    (100, [89, 94], [(89, 100)]),
    (100, [95], [(95, 100)]),
    (100, [96], []),
    (None, [100, 50], []),
    (100, [50, 0, 7, 0, 0], [(50, 100), (0, 50), (0, 0), (0, 0)]),
    (-100, [-96, -92, 0, -92, -80], [(-96, -100), (-92, -96), (-92, -92)]),
]

# Each case: price at each check, days to departure, expected buy reasons at the last check.
BUY_RULE_CASES = [
    ([100] * 5, 1, []),
    ([100] * 6, 10, ["flat"]),
    ([100] * 5 + [101], 10, ["flat"]),
    ([100] * 5 + [99], 10, []),
    ([0] * 6, 10, []),
    ([120, 115, 110, 105, 100, 103], 10, ["tick_up"]),
    ([120, 115, 110, 105, 100, 102], 10, []),
    ([100, 130, 130, 130, 105, 120], 10, ["tick_up"]),
    ([100, 130, 130, 130, 106, 120], 10, []),
    ([100, 130, 130, 130, 130, 110], 3, ["urgency"]),
    ([100, 130, 130, 130, 130, 111], 3, []),
    ([100, 130, 130, 130, 130, 110], 4, []),
    ([100, 130, 130, 130, 130, 110], -1, ["urgency"]),
    ([120, 115, 110, 105, 100, 103], 2, ["tick_up", "urgency"]),
]


def test_baseline_updates_only_on_alert_within_a_check(either_spark):
    rows = []
    for case_id, (previous_price, prices, _) in enumerate(PRICE_DROP_CASES):
        rows += [offer(1, price, site=str(case_id)) for price in prices] + [
            offer(0, previous_price, site=str(case_id))
        ]
    alerts = values(
        drop_alerts(make_price_log(either_spark, rows)),
        "row_seq",
        "site",
        "price",
        "baseline",
    )
    assert [alert[1:] for alert in alerts] == [
        (str(n), *alert) for n, case in enumerate(PRICE_DROP_CASES) for alert in case[2]
    ]


def test_gradual_price_decline_does_not_alert(spark):
    assert drop_alerts(
        make_price_log(spark, [offer(n, 100 - 3 * n) for n in range(8)])
    ).isEmpty()


def test_same_day_mode_uses_lower_threshold_and_alerts_only_on_departure_day(spark):
    overrides = {"flight_date": at_hour(24).date(), "airline": "<Air> & Co"}
    log_df = make_price_log(
        spark,
        [
            offer(hour, price, **overrides)
            for hour, price in [(0, 2e6), (23.9, 1e6), (24, 980_000)]
        ],
    )
    (alert,) = collect_dicts(drop_alerts(log_df, same_day=True))
    assert (alert["timestamp_utc"], alert["baseline"]) == (at_hour(24), 1e6)
    for substring in (
        "Same-day",
        "980,000 IRT",
        "&lt;Air&gt; &amp; Co",
        "2%",
        "1,000,000",
    ):
        assert substring in alert["message"]


def test_buy_rules(spark):
    rows = [
        offer(
            hour,
            price,
            site=str(case_id),
            flight_date=START.date() + timedelta(days=days),
        )
        for case_id, (prices, days, _) in enumerate(BUY_RULE_CASES)
        for hour, price in enumerate(prices)
    ]
    checks = sorted(
        collect_dicts(compute_series_features(make_price_log(spark, rows))),
        key=lambda check: check["check_no"],
    )
    actual = {
        int(check["site"]): [reason for reason in REASONS if check[reason]]
        for check in checks
    }
    assert actual == {
        case_id: reasons for case_id, (_, _, reasons) in enumerate(BUY_RULE_CASES)
    }


def test_only_the_last_signalled_price_is_suppressed(spark):
    prices = [1000] * 7 + [1001, 1000]
    log_df = make_price_log(
        spark, [*(offer(hour, price) for hour, price in enumerate(prices)), empty(6.5)]
    )
    assert values(buy_signals(log_df), "timestamp_utc") == [
        at_hour(5),
        at_hour(7),
        at_hour(8),
    ]


def test_signal_reports_airlines_of_first_nonzero_and_cheapest_offers(spark):
    overrides = {"flight_date": START.date()}
    offers = [
        offer(1, price, airline=name, **overrides)
        for price, name in [(0, "Free"), (9, "First"), (5, "Second")]
    ]
    log_df = make_price_log(
        spark, [offer(0, 5, **overrides), *offers, offer(2, 0, **overrides)]
    )
    (signal,) = collect_dicts(buy_signals(log_df, AlertRules(min_checks=2)))
    assert (signal["price"], signal["airline"], signal["cheapest_airline"]) == (
        0,
        "First",
        "Free",
    )
    assert "0 day(s) left" in signal["message"]


def test_job_count_for_large_check_does_not_scale_with_alert_count(spark):
    def count_jobs(alert_count):
        prices = [1000 * 0.9**n for n in range(1, alert_count + 1)] + [900] * 2_100
        job_group = f"crowded-{alert_count}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        assert (
            drop_alerts(
                make_price_log(
                    spark, [offer(0, 1000), *(offer(1, price) for price in prices)]
                )
            ).count()
            == alert_count
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(40) <= count_jobs(1) + 2
