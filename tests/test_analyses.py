"""Test analyses that have no SQL equivalent against brute-force results or synthetic data with known answers."""

import math
import random
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from farelens.jobs.reports import analyse
from farelens.operators.airlines import group_airline_names
from farelens.operators.market import (
    build_daily_flight_sketches,
    estimate_distinct_flights,
    estimate_route_quantiles,
)
from farelens.operators.thinning import downsample_quotes
from tests.helpers import (
    TODAY,
    empty,
    at_hour,
    make_price_log,
    offer,
    collect_dicts,
    values,
)


def test_downsampling_keeps_only_endpoints_minimum_and_significant_changes(
    either_spark,
):
    rng = random.Random(8)
    series = {"single": [5.0], "flat": [7.0] * 90}
    for name, volatility in [("calm", 0.004), ("edgy", 0.012), ("wild", 0.05)]:
        log_returns = [rng.gauss(0, volatility) for _ in range(300)]
        series[name] = [
            round(100 * math.exp(sum(log_returns[:n])), 1) for n in range(300)
        ]
    rows = [
        offer(hour, price, site=name)
        for name, prices in series.items()
        for hour, price in enumerate(prices)
    ]
    log_df = make_price_log(
        either_spark, [*rows, offer(3, 0, site="flat"), offer(4, 99, site="flat")]
    )
    sampled_points = set(
        values(downsample_quotes(log_df, min_chunk=1), "site", "timestamp_utc", "price")
    )

    assert sampled_points <= {
        (row["site"], row["timestamp_utc"], row["price"]) for row in rows
    }
    for name, prices in series.items():
        last_sampled_price = prices[0]
        for hour, price in enumerate(prices):
            is_required = hour in (0, len(prices) - 1, prices.index(min(prices)))
            if (name, at_hour(hour), price) in sampled_points:
                assert (
                    is_required
                    or abs(price - last_sampled_price) > 0.01 * last_sampled_price
                )
                last_sampled_price = price
            else:
                assert (
                    not is_required
                    and abs(price - last_sampled_price) <= 0.02 * last_sampled_price
                )


def test_name_groups_match_pairwise_comparison(spark):
    rng = random.Random(9)
    names = ["".join(rng.choices("abc", k=rng.randint(5, 8))) for _ in range(150)]
    names += [
        "Aéro-Zed",
        "AERO ZED",
        "aero zed",
        "ａｅｒｏzed²",
        "Fly",
        "FLY",
        "Fla",
        "",
        "--",
        "!",
        "دوفیبوگا\u200cایر",
    ]
    names += [
        "دوفيبوگا ایر",
        "x" * 2000,
        "x" * 1999 + "y",
        "𐐀𐐁𐐂𐐃𐐄𐐅",
        "𐐀𐐁𐐂𐐃𐐄z",
        "aero zed",
    ]

    def normalize(name):
        return "".join(
            c
            for c in unicodedata.normalize("NFKD", name).lower()
            if c.isalpha() or c.isdecimal()
        )

    def is_fuzzy_match(a, b):
        if a == b or min(len(a), len(b)) < 6:
            return a == b != ""
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
            min(len(a), len(b)),
        )
        return (
            a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
            or a[prefix_len:] == b[prefix_len + 1 :]
        )

    counts, groups = Counter(names), []
    for name in counts:
        matching_groups = [
            group
            for group in groups
            if any(is_fuzzy_match(normalize(name), normalize(other)) for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {name}.union(*matching_groups)
        ]
    expected = [
        (n, counts[n], min(g, key=lambda m: (-counts[m], m)), len(g))
        for g in groups
        for n in g
    ]
    log_df = make_price_log(
        spark, [offer(0, None, airline=name) for name in [*names, None]]
    )
    assert values(group_airline_names(log_df)) == sorted(expected)


def test_sketch_estimates_are_within_error_bounds(spark):
    log_df = spark.range(120_000).selectExpr(
        "'a' AS site",
        "string(id % 12000 + id DIV 12000 * 3000) AS origin",
        "'B' AS destination",
        f"DATE '{TODAY}' AS flight_date",
        "timestamp_seconds(id DIV 12000 * 86400) AS timestamp_utc",
        "double(id * 7919 % 120000) AS price",
    )
    for n, (_, _, offer_count, daily_flights, weekly_flights) in enumerate(
        values(estimate_distinct_flights(build_daily_flight_sketches(log_df)))
    ):
        assert offer_count == 12_000
        assert math.isclose(daily_flights, 12_000, rel_tol=0.05)
        assert math.isclose(weekly_flights, 12_000 + 3_000 * min(n, 6), rel_tol=0.05)

    (route,) = collect_dicts(
        estimate_route_quantiles(log_df.withColumn("origin", log_df.destination), TODAY)
    )
    assert route["offers"] == 120_000
    assert all(
        abs(route[f"p{percentile}"] - percentile * 1_200) <= 1_200
        for percentile in (10, 50, 90)
    )


def test_reports_are_written_in_order(either_spark, tmp_path):
    rng = random.Random(10)
    rows = [
        offer(rng.randrange(9), rng.randrange(99), site=rng.choice("aaabcdefg"))
        for _ in range(90)
    ]
    analyse(
        make_price_log(
            either_spark, rows + [empty(n, site=site) for n, site in enumerate("abc")]
        ),
        str(tmp_path),
    )

    def read_report(name):
        return [
            row
            for file in sorted((tmp_path / name).glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]

    min_prices = [row["min_price"] for row in read_report("price_summary")]
    assert min_prices == sorted(min_prices)
    assert [row["site"] for row in read_report("no_results")] == ["c", "b", "a"]
    points = [(row["chart"], row["point_no"]) for row in read_report("charts")]
    point_counts = Counter(chart for chart, _ in points)
    assert points == [
        (chart, n + 1) for chart, count in point_counts.items() for n in range(count)
    ]
    assert len(points) == 90
