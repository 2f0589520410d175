"""Queries for replaying and tuning drop alerts and buy signals on the price log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import drops, signals
from farelens.plans.defaults import NOW, TODAY
from farelens.sources.tables import read_table


def drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers at least 5% below their series' lowest known price."""
    return drops.drop_alerts(read_table(spark, data_dir, "price_log"))


def same_day_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers at least 2% below the lowest known price on the day of departure."""
    return drops.drop_alerts(read_table(spark, data_dir, "price_log"), same_day=True)


def drop_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate drop alert volume and precision at several thresholds."""
    return drops.evaluate_drop_thresholds(read_table(spark, data_dir, "price_log"))


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling features and the three buy rule flags for every priced check."""
    return signals.compute_series_features(read_table(spark, data_dir, "price_log"))


def buy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deduplicated buy signals from the price log."""
    return signals.buy_signals(read_table(spark, data_dir, "price_log"))


def unsent_signals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the series priced in the last 24 hours that have an active but unsent buy signal."""
    log = read_table(spark, data_dir, "price_log")
    sent_signals = read_table(spark, data_dir, "sent_signals", missing_ok=True)
    return signals.find_unsent_signals(
        log, sent_signals, now - timedelta(days=1), now.date()
    )


def buy_signal_backtest(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Backtest each buy rule on departed flights."""
    return signals.backtest_buy_rules(read_table(spark, data_dir, "price_log"), today)
