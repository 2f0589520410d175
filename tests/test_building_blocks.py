"""Test the general-purpose operators against brute-force reference results."""

import random
import statistics
from itertools import groupby

import pytest

from farelens.operators.components import connected_components
from farelens.operators.joins import skew_join
from farelens.operators.medians import exact_median
from farelens.operators.numbering import add_global_row_numbers
from farelens.operators.ordering import (
    ROW_NUMBER,
    PrecedingAggregate,
    Lag,
    Ordering,
    RunningAggregate,
)
from farelens.operators.spans import aggregate_covering_spans
from tests.helpers import make_df, make_price_log, offer, values


@pytest.mark.parametrize(
    ("split", "descending"), [(False, False), (True, False), (True, True)]
)
def test_scan_matches_brute_force(splitting_spark, split, descending):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), n, rng.choice([None, *range(50)]))
        for n in range(40)
    ]
    scanned_df = Ordering(["key"], ["n"], split, descending).scan(
        make_df(splitting_spark, "key string, n int, value int", rows),
        number=ROW_NUMBER,
        low=RunningAggregate("min", "value"),
        high=PrecedingAggregate("max", "value"),
        total=PrecedingAggregate("sum", "value"),
        last=Lag("value"),
        far=Lag("value", 11),
    )
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1]), reverse=descending),
        lambda r: r[0],
    ):
        preceding = []
        for _, n, value in group:
            non_null = [v for v in preceding if v is not None]
            running_min = min(non_null + [value] * (value is not None), default=None)
            lags = [
                preceding[-offset] if len(preceding) >= offset else None
                for offset in (1, 11)
            ]
            expected[n] = (
                len(preceding) + 1,
                running_min,
                max(non_null, default=None),
                sum(non_null) if non_null else None,
                *lags,
            )
            preceding.append(value)
    assert {row[1]: row[3:] for row in values(scanned_df)} == expected


def test_large_group_is_split_across_partitions(splitting_spark):
    df = splitting_spark.range(8_000).selectExpr("'hot' AS key", "id")
    scanned_df = Ordering.measured(df, ["key"], ["id"]).scan(df, number=ROW_NUMBER)
    tasks_df = scanned_df.selectExpr(
        "spark_partition_id() AS task", "number = id + 1 AS right"
    )
    assert all(
        is_correct and count < 2_000
        for _, is_correct, count in values(tasks_df.groupBy("task", "right").count())
    )


def test_row_numbers_are_consecutive_across_blocks(splitting_spark):
    numbered_df, count = add_global_row_numbers(
        splitting_spark.range(1_000).selectExpr("id * 7 % 1000 AS n"), ["n"], "number"
    )
    assert (count, values(numbered_df)) == (1_000, [(n, n + 1) for n in range(1_000)])


def test_split_depends_on_run_count_not_row_count(splitting_spark):
    assert not Ordering.by_run(
        make_price_log(splitting_spark, [offer(n % 2, 1) for n in range(50)])
    ).split
    assert Ordering.by_run(
        make_price_log(splitting_spark, [offer(n, 1) for n in range(4)])
    ).split


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    for name, value in {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }.items():
        session.conf.set(name, value)
    skewed_df = session.range(50_000, numPartitions=8).selectExpr(
        "least(id, 100) AS key", "id"
    )
    min_ids_df = skewed_df.groupBy("key").min("id")
    totals_df = (
        skew_join(skewed_df, min_ids_df, ["key"]).groupBy("key").sum("id", "min(id)")
    )
    assert len(totals_df.collect()) == 101
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_weighted_median_matches_brute_force(either_spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(25), rng.randrange(-5, 30) / 2, rng.randint(1, 3))
        for _ in range(120)
    ]
    weighted_df = make_df(either_spark, "key int, v double, n int", rows)
    medians_df = exact_median(
        weighted_df, Ordering.measured(weighted_df, ["key"]), "v", "median", weight="n"
    )
    groups = {
        key: [v for row_key, v, n in rows if row_key == key for _ in range(n)]
        for key, _, _ in rows
    }
    assert values(medians_df) == sorted(
        (key, statistics.median(group)) for key, group in groups.items()
    )


def test_span_aggregation_matches_brute_force(either_spark):
    rng = random.Random(4)
    starts = [rng.randrange(-60, 60) for _ in range(60)]
    spans = [
        (start, start + rng.choice([-1, 0, 1, 2, 7, 30]), rng.randrange(99), 1)
        for start in starts
    ]
    instants = range(-70, 100)
    actual_df = aggregate_covering_spans(
        make_df(either_spark, "first bigint, last bigint, low int, n int", spans),
        make_df(either_spark, "instant bigint", [(t,) for t in instants] * 2),
        low="min",
        n="sum",
    )
    lows_by_instant = {
        t: [low for start, end, low, _ in spans if start <= t <= end] for t in instants
    }
    assert values(actual_df) == [
        (t, min(lows, default=None), len(lows) or None)
        for t, lows in lows_by_instant.items()
    ]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(300, 300), (7, 9), (9, 7)]
    roots_df = connected_components(make_df(spark, "a int, b int", edges))
    assert values(roots_df) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
