"""Monitoring queries for collector health and price log data quality."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelens.jobs.reports import audit
from farelens.operators import health, quality, search_plan
from farelens.plans.common import resolve_output_dir
from farelens.plans.defaults import LAST_FLIGHT_DATE, NOW
from farelens.sources.tables import read_table


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, offers and failures per run, flagging runs with failures and no offers."""
    return health.run_health(*_read_log_and_errors(spark, data_dir))


def error_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five failed searches of each run."""
    return health.sample_run_errors(read_table(spark, data_dir, "search_errors"))


def blocked_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of failed runs that suggest a site blocked the collector."""
    return health.find_blocked_streaks(*_read_log_and_errors(spark, data_dir))


def site_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search outcomes per site and day, flagging spikes in the empty-result rate."""
    return health.compute_daily_site_health(*_read_log_and_errors(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed searches by error message pattern."""
    return health.summarize_failure_causes(read_table(spark, data_dir, "search_errors"))


def search_coverage(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    end_date: date = LAST_FLIGHT_DATE,
) -> DataFrame:
    """Compare the last 24 hours of searches with the search plan, per route and site."""
    routes = read_table(spark, data_dir, "watched_routes")
    site_rules = read_table(spark, data_dir, "site_rules")
    return search_plan.compute_search_coverage(
        routes, site_rules, *_read_log_and_errors(spark, data_dir), now, end_date
    )


def log_quality_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write log rows flagged by data quality rules to a review table and count them per site and rule."""
    return audit(
        read_table(spark, data_dir, "price_log"), resolve_output_dir(spark, out)
    )


def late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving runs (appended after newer runs) and report their delay."""
    return quality.find_late_runs(read_table(spark, data_dir, "price_log"))


def _read_log_and_errors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_log"), read_table(
        spark, data_dir, "search_errors"
    )
