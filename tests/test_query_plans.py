"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from farelens.plans import alerts, analysis, digests, monitoring, trips


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(query):
        query(spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (alerts.buy_signals, 2),
        (analysis.chart_thinning, 2),
        (analysis.sold_out_spells, 2),
        (digests.flight_trend_floor, 2),
        (digests.latest_snapshot, 1),
        (monitoring.run_health, 1),
        (trips.round_trip_fares, 3),
    ],
)
def test_queries_stay_in_jvm_and_reuse_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("hashpartitioning") <= shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(digests.weekday_mean)
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(flight_date,2025-03-10\).*LessThan\(price,Infinity\)",
        plan,
    )
    assert "ReadSchema: struct<flight_date:date,price:double>" in plan


def test_error_sample_applies_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(monitoring.error_sample))
