import math
import random

from farelens.operators import flight_links
from farelens.operators.lineage import summarize_fare_change_causes, offer_lineage
from farelens.sources.scratch import materialize
from tests.helpers import empty, make_price_log, offer, collect_dicts, values

# Each case: one airline's prices in two checks, the cause of the lowest-fare change, and the second check's events.
FARE_CHANGE_CASES = [
    ([100, 150, 200], [150, 200, 250], "sold_out", ["same", "same", "new"]),
    ([150, 200, 250], [100, 150, 200], "cheaper_flight", ["new", "same", "same"]),
    ([100, 150], [150, 150], "repriced_up", ["same", "up"]),
    ([100, 150, 200], [152, 203, 260], "sold_out", ["up", "up", "new"]),
    ([100, 105, 111], [104, 109, 115], "repriced_up", ["up", "up", "up"]),
    ([100, 100], [0, 98, 98], "cheaper_flight", ["new", "down", "down"]),
]


def test_matches_offers_by_exact_price_then_nearest_price(spark):
    rows = [
        offer(hour, p, site=str(n))
        for n, case in enumerate(FARE_CHANGE_CASES)
        for hour in (0, 1)
        for p in case[hour]
    ]
    actual = iter(
        values(offer_lineage(make_price_log(spark, rows)), "row_seq", "cause", "event")
    )
    for old_prices, new_prices, cause, events in FARE_CHANGE_CASES:
        assert [next(actual)[1:] for _ in old_prices] == [(None, "new")] * len(
            old_prices
        )
        assert [next(actual)[1:] for _ in new_prices] == list(
            zip([cause, None, None], events)
        )


def test_tracks_synthetic_flights_through_sellouts_and_new_listings(either_spark):
    rng = random.Random(12)
    rows, expected_links = [], set()
    for site in "abcdef":
        flights = [{"price": 100 * 1.4**n} for n in range(4)]
        for hour in range(15):
            if rng.random() < 0.3:
                flights = [*flights[1:], {"price": flights[-1]["price"] * 1.4}]
            for flight in rng.sample(flights, len(flights)):
                flight["price"] *= rng.choice([1, 1, rng.uniform(0.95, 1.06)])
                rows.append(offer(hour, round(flight["price"]), site=site))
                if "seen" in flight:
                    expected_links.add((flight["seen"], len(rows)))
                flight["seen"] = len(rows)

    actual = values(
        offer_lineage(make_price_log(either_spark, rows)), "flight_id", "row_seq"
    )
    actual_links = {
        (prev[1], curr[1])
        for prev, curr in zip(actual, actual[1:])
        if prev[0] == curr[0]
    }
    assert len(actual) == len(rows)
    assert len(actual_links & expected_links) >= 0.98 * len(
        actual_links | expected_links
    )


def test_lineage_distinguishes_sellout_from_price_increase(spark):
    checks = [
        {"early": 100, "noon": 150, "late": 200, "other": 300},
        {"early": 110, "noon": 160, "late": 210, "other": 300},
        {"noon": 165, "late": 215},
        {"noon": 155, "late": 205, "other": 290},
        {"extra": 90, "noon": 150, "late": 200},
        {"extra": 90, "late": 190},
    ]
    observations = [
        (hour, flight, price)
        for hour, check in enumerate(checks)
        for flight, price in check.items()
    ]
    rows = [
        offer(hour, price, airline=None if flight == "other" else "Air A")
        for hour, flight, price in observations
    ]
    lineage_df = materialize(
        offer_lineage(make_price_log(spark, [*rows, empty(2.5)])), "lineage"
    )
    actual = sorted(collect_dicts(lineage_df), key=lambda row: row["row_seq"])

    flights = [flight for _, flight, _ in observations]
    assert [row["flight_id"] for row in actual] == [
        flights.index(flight) + 1 for flight in flights
    ]
    causes = [row["cause"] for row in actual if row["cause"]]
    assert causes == ["repriced_up", "sold_out", "repriced_down", "cheaper_flight"]
    assert [row["event"] for row in actual if row["airline"] is None] == [
        "new",
        "same",
        "returned",
    ]
    assert math.isclose(
        dict(
            values(summarize_fare_change_causes(lineage_df), "cause", "mean_change_pct")
        )["sold_out"],
        50,
    )


def test_lineage_is_unchanged_when_series_is_split_across_tasks(
    spark, splitting_spark, monkeypatch
):
    rng = random.Random(4)
    prices = [-50, 0, 0, 80, 100, 100, 104, 110, 125, 150, 160, 240, 400]
    rows = [
        offer(
            hour,
            rng.choice(prices),
            site=site,
            airline=rng.choice(["Air A", "Air A", "Air B", None]),
        )
        for site in "abcd"
        for hour in rng.sample(range(25), 25)
        for _ in range(rng.randint(1, 9))
    ]
    monkeypatch.setattr(flight_links, "_BATCH_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert values(offer_lineage(make_price_log(session, rows))) == values(
        offer_lineage(make_price_log(splitting_spark, rows))
    )
