"""Test that large logs are sorted and aggregated in bounded partitions without changing the results."""

import random

import pytest

from farelens.jobs.tables import CURRENT_FARES, LOG
from farelens.operators import (
    airlines,
    checks,
    history,
    lineage,
    market,
    quality,
    signals,
)
from farelens.operators.portions import PARTITION_ROWS_SETTING, repartition_by_keys
from farelens.plans import streams
from farelens.streaming import views
from tests.helpers import assert_tables_equal, day, make_price_log, offer, values


@pytest.fixture(scope="module")
def portioning_spark(spark):
    session = spark.newSession()
    session.conf.set(PARTITION_ROWS_SETTING, "100")
    return session


def make_dense_log(spark):
    rng = random.Random(3)
    rows = [
        offer(
            check_index * 5,
            rng.choice([0, 90, 100, 100, 130]),
            site=site,
            flight_date=day(n),
            airline=airline,
        )
        for check_index in range(12)
        for site in "abc"
        for n in range(4)
        for airline in rng.choices(["Air A", "Air B", None], k=rng.randint(0, 5))
    ]
    return make_price_log(spark, rows)


@pytest.fixture
def portioned_plan(spark, portioning_spark, capsys):
    """Assert that repartitioning the log does not change an operator's result, then return its physical plan."""

    def explain(operator):
        result = operator(make_dense_log(portioning_spark))
        result.explain()
        plan = capsys.readouterr().out
        expected = operator(make_dense_log(spark)).toArrow()
        assert expected.num_rows > 0
        assert_tables_equal(result.toArrow(), expected)
        assert "REPARTITION_BY_NUM" in plan
        return plan

    return explain


def test_skewed_key_is_spread_evenly_across_partitions(portioning_spark):
    df = repartition_by_keys(make_price_log(portioning_spark, [offer(0, 100)] * 2000))
    partition_sizes = values(
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count(), "count"
    )
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) <= 150


def test_offer_lineage_shuffles_once(portioned_plan):
    assert portioned_plan(lineage.offer_lineage).count("Exchange") == 1


def test_fare_change_summary_adds_one_shuffle(portioned_plan):
    plan = portioned_plan(
        lambda log: lineage.summarize_fare_change_causes(lineage.offer_lineage(log))
    )
    assert plan.count("Exchange") == 2


def test_site_price_gaps_avoids_joins(portioned_plan):
    assert "Join" not in portioned_plan(market.site_price_gaps)


def test_duplicate_detection_shuffles_once(portioned_plan):
    assert portioned_plan(quality.suspect_rows).count("Exchange") == 1


def test_priced_checks_shuffles_once(portioned_plan):
    assert portioned_plan(signals.priced_checks).count("Exchange") == 1


def test_daily_price_bars_shuffles_once(portioned_plan):
    assert portioned_plan(history.daily_price_bars).count("Exchange") == 1


def test_current_fares_batch_materializes_only_latest_checks(
    spark, store, tmp_path, monkeypatch
):
    row_counts, materialize = [], views.materialize

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(views, "materialize", materialize_spy)
    make_dense_log(spark).write.parquet(str(tmp_path / "price_log.parquet"))
    streams.stream_current_fares(spark, str(tmp_path), out=store.root)
    assert row_counts == [store.read(CURRENT_FARES).count()] == [12]


def test_airline_ranking_shuffles_offers_once(portioned_plan, monkeypatch):
    monkeypatch.setattr(airlines, "materialize", lambda df, label: df)
    shuffles = [
        line
        for line in portioned_plan(airlines.airline_ranking).splitlines()
        if "Exchange" in line
    ]
    assert not any("timestamp_utc" in line for line in shuffles)


def test_buy_signals_shuffles_once(portioned_plan):
    assert portioned_plan(signals.buy_signals).count("Exchange") == 1


def test_latest_snapshot_does_not_sort_before_shuffle(portioned_plan):
    assert "Sort" not in portioned_plan(checks.latest_snapshot).partition("Exchange")[2]


def test_current_offers_does_not_sort_before_shuffle(portioned_plan):
    assert "Sort" not in portioned_plan(checks.current_offers).partition("Exchange")[2]
