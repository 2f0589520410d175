"""Fare analysis queries: price history, sellouts, booking lead time and market statistics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelens.jobs.reports import analyse
from farelens.operators import (
    airlines,
    booking,
    history,
    lineage,
    market,
    sellouts,
    thinning,
)
from farelens.plans.common import resolve_output_dir
from farelens.plans.defaults import NOW, TODAY
from farelens.sources.tables import read_table, write_parquet


def analysis_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the price summary, the no-results report and the chart data; return one row per series."""
    return analyse(
        read_table(spark, data_dir, "price_log"), resolve_output_dir(spark, out)
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of the lowest price per check for each series."""
    return history.build_price_lists(read_table(spark, data_dir, "price_log"))


def price_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the chart data for each series, with one point per offer."""
    return write_parquet(
        history.build_chart_points(read_table(spark, data_dir, "price_log")),
        resolve_output_dir(spark, out),
    )


def chart_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series' quotes for charting, with a 2% error tolerance."""
    return thinning.downsample_quotes(read_table(spark, data_dir, "price_log"))


def fare_intervals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the log as an SCD Type 2 history, with one row per interval of unchanged lowest price."""
    return write_parquet(
        history.build_fare_intervals(read_table(spark, data_dir, "price_log")),
        resolve_output_dir(spark, out),
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per series and day."""
    return history.daily_price_bars(read_table(spark, data_dir, "price_log"))


def route_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index per route, controlling for added and removed series."""
    return history.compute_route_price_index(read_table(spark, data_dir, "price_log"))


def offer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match offers to flights across checks and classify each change in a series' lowest price by cause."""
    return lineage.offer_lineage(read_table(spark, data_dir, "price_log"))


def fare_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowest-price changes per route caused by repricing, sellouts and new flights."""
    return lineage.summarize_fare_change_causes(offer_lineage(spark, data_dir))


def sellout_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the checks where a series changed from priced to no results."""
    return sellouts.find_sellout_transitions(read_table(spark, data_dir, "price_log"))


def sold_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold-out periods, with the prices before and after each one."""
    return sellouts.find_sold_out_periods(read_table(spark, data_dir, "price_log"))


def sellout_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a flight is still on sale, by route and days to departure."""
    return sellouts.estimate_sellout_survival(read_table(spark, data_dir, "price_log"))


def stale_fares(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Find fares that the digest treats as current but that are sold out or over 24 hours old."""
    return sellouts.find_stale_fares(read_table(spark, data_dir, "price_log"), now)


def lead_time_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative fares by route and lead time to departure."""
    return booking.lead_time_price_curve(read_table(spark, data_dir, "price_log"))


def best_booking_lead(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the median lead time of the lowest fare and the last-minute booking premium per route."""
    return booking.best_booking_lead(read_table(spark, data_dir, "price_log"), today)


def buy_price_limits(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the buy threshold (the expected cost of waiting) by route and days to departure."""
    return booking.buy_price_limits(read_table(spark, data_dir, "price_log"), today)


def site_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices for the same flights between each pair of sites."""
    return market.site_price_gaps(read_table(spark, data_dir, "price_log"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that are outliers relative to their flight's median fare."""
    return market.find_price_outliers(read_table(spark, data_dir, "price_log"))


def route_quantiles_approx(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute approximate fare quantiles per route."""
    return market.estimate_route_quantiles(
        read_table(spark, data_dir, "price_log"), today
    )


def common_fares_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent prices on each route."""
    return market.find_common_fares(read_table(spark, data_dir, "price_log"))


def series_counts_approx(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one sketch per site and day, then use them to estimate daily and weekly distinct flight counts."""
    sketches = market.build_daily_flight_sketches(
        read_table(spark, data_dir, "price_log")
    )
    return market.estimate_distinct_flights(
        write_parquet(sketches, resolve_output_dir(spark, out))
    )


def airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's airlines by how often they offer the lowest price."""
    return airlines.airline_ranking(read_table(spark, data_dir, "price_log"))


def airline_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each airline name variant to a canonical name."""
    return airlines.group_airline_names(read_table(spark, data_dir, "price_log"))
