"""Trip planning queries over the currently available fares."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import shopping
from farelens.plans.defaults import NOW, TODAY
from farelens.sources.tables import read_table


def fare_calendar(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the cheapest available fare for each watched route on each of the next 21 dates."""
    return shopping.build_fare_calendar(*_read_log_and_routes(spark, data_dir), today)


def flexible_date_savings(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the savings from shifting the departure date by up to three days."""
    return shopping.compute_flexible_date_savings(
        read_table(spark, data_dir, "price_log"), today
    )


def backup_route_savings(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the savings from flying to a backup destination."""
    return shopping.compute_backup_route_savings(
        *_read_log_and_routes(spark, data_dir), today
    )


def round_trip_fares(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Pair each outbound fare with the cheapest return flight 2 to 14 days later."""
    return shopping.find_round_trip_fares(
        read_table(spark, data_dir, "price_log"), today
    )


def top_price_falls(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the 100 upcoming series with the largest percentage price drop over the last 24 hours."""
    return shopping.find_top_price_drops(read_table(spark, data_dir, "price_log"), now)


def cheapest_connections(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find the cheapest itinerary of one-way fares from the home airport to each reachable airport."""
    return shopping.find_cheapest_connections(
        *_read_log_and_routes(spark, data_dir), today
    )


def _read_log_and_routes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_log"), read_table(
        spark, data_dir, "watched_routes"
    )
