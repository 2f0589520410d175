"""Fare digest queries: the full digest, individual sections and historical snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelens.jobs.reports import backfill_digests, publish_digest
from farelens.jobs.tables import DIGEST_HISTORY
from farelens.operators import chat, checks, digest, past_digests, trends
from farelens.plans.common import horizon, create_output_store
from farelens.plans.defaults import CHAT_ID, FIRST_DIGEST_DATE, TODAY
from farelens.sources.tables import read_table


def daily_digest(
    spark: SparkSession, data_dir: str, today: date = TODAY, out: str | None = None
) -> DataFrame:
    """Write the full digest to the digest outbox. A missing log is reported as having no prices."""
    return publish_digest(
        create_output_store(spark, out),
        read_table(spark, data_dir, "price_log", missing_ok=True),
        today,
    )


def route_digest(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each route's cheapest current fare in the next 20 days, with that flight's trend and price floor."""
    return digest.build_route_digest(horizon(spark, data_dir, today))


def cheapest_next_days(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each route's cheapest current fare departing within five days."""
    return digest.get_cheapest_near_term_fares(
        horizon(spark, data_dir, today).current, today
    )


def route_median(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Rank routes by exact median fare for the next 20 days."""
    return digest.rank_routes_by_median_price(horizon(spark, data_dir, today))


def weekday_mean(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Rank departure weekdays by mean fare for the next 20 days."""
    return digest.rank_weekdays_by_mean_price(horizon(spark, data_dir, today))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers from the latest priced check of each series."""
    return checks.latest_snapshot(read_table(spark, data_dir, "price_log"))


def flight_trend_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price trend and floor for each route and flight date."""
    return trends.compute_trend_and_floor(read_table(spark, data_dir, "price_log"))


def digest_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DIGEST_DATE,
    today: date = TODAY,
    out: str | None = None,
) -> DataFrame:
    """Backfill the daily route digest from `start_date` through `today` and return the digest history."""
    store = create_output_store(spark, out)
    backfill_digests(store, read_table(spark, data_dir, "price_log"), start_date, today)
    return store.read(DIGEST_HISTORY)


def fares_at_request_time(
    spark: SparkSession, data_dir: str, chat_id: int = CHAT_ID
) -> DataFrame:
    """Return the digest headline as of the time each `/check` request was received."""
    requests = chat.digest_requests(
        read_table(spark, data_dir, "chat_updates"), chat_id
    )
    return past_digests.with_headlines_as_of_request(
        read_table(spark, data_dir, "price_log"), requests
    )
