"""Base views of the price log, shared by the other operators.

A *series* is one site, route and flight date. A *check* is a series in one run. An *offer* is a row with a
finite price, zero included. A *quote* is the lowest positive price of a check.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import hours_to_departure, utc_date
from farelens.functions.prices import (
    IS_MISMATCH,
    IS_NO_RESULTS,
    IS_OFFER,
    IS_POSITIVE_OFFER,
)
from farelens.operators.joins import skew_join
from farelens.operators.ordering import Ordering
from farelens.operators.portions import repartition_by_keys
from farelens.schemas import CHECK_KEY, OFFER_COLUMNS, SERIES_KEY

ROUTE_LABEL = "concat(origin, '->', destination)"


def offers(log: DataFrame) -> DataFrame:
    return log.filter(IS_OFFER)


def positive_offers(log: DataFrame) -> DataFrame:
    return log.filter(IS_POSITIVE_OFFER)


def no_results(log: DataFrame) -> DataFrame:
    """Return the rows for searches that succeeded with no results."""
    return log.filter(IS_NO_RESULTS)


def filter_departure_window(df: DataFrame, today: date, days: int) -> DataFrame:
    """Filter to flights departing between `today` and `days` days later, inclusive."""
    return df.filter(F.col("flight_date").between(today, today + timedelta(days=days)))


def with_lead_time(log: DataFrame) -> DataFrame:
    """Add the route label and the hours remaining until the day of departure."""
    return log.select(
        "*",
        *aliased_columns(route=ROUTE_LABEL, hours_to_departure=hours_to_departure()),
    )


def check_prices(log: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the minimum offer price per run, grouped by series or by coarser `keys`."""
    return (
        offers(log)
        .groupBy(*keys, "timestamp_utc")
        .agg(*aliased_columns(price="min(price)"))
    )


def quotes(log: DataFrame) -> DataFrame:
    return check_prices(
        repartition_by_keys(positive_offers(log).select(*CHECK_KEY, "price"))
    )


def summarise_checks(log: DataFrame) -> DataFrame:
    """Return the minimum price and the no-results and mismatch flags of every check, including unpriced ones."""
    agg_exprs = aliased_columns(
        price=f"min(price) FILTER (WHERE {IS_OFFER})",
        no_results=f"bool_or({IS_NO_RESULTS})",
        mismatch=f"bool_or({IS_MISMATCH})",
    )
    return log.groupBy(*CHECK_KEY).agg(*agg_exprs)


def daily_lows(log: DataFrame) -> DataFrame:
    """Return each series' lowest positive price (`low`) per UTC day (`check_date`)."""
    grouped = positive_offers(log).groupBy(*SERIES_KEY, utc_date().alias("check_date"))
    return grouped.agg(*aliased_columns(low="min(price)"))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's first row by the ascending SQL expressions in `order_by`, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    sort_fields = [
        expr if expr in value_cols else f"{expr} AS _rank{i}"
        for i, expr in enumerate(order_by)
    ]
    struct_fields = ", ".join(
        [*sort_fields, *(name for name in value_cols if name not in order_by)]
    )
    first_rows = (
        df.groupBy(*keys)
        .agg(*aliased_columns(_first=f"min(struct({struct_fields}))"))
        .filter("_first IS NOT NULL")
    )
    return first_rows.selectExpr(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def cheapest_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's cheapest offer, breaking ties by earliest observation."""
    return first_row_per_group(df, keys, ["price", "timestamp_utc", "row_seq"])


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Return all offers from each series' latest priced check, even if later searches were empty.

    Window ranking needs only one shuffle but processes each series in a single task. A log with a very long series
    is instead joined to its latest timestamps: Spark can split that join, and holds only the timestamps in memory.
    """
    offers_df = offers(log).select(*OFFER_COLUMNS)
    if Ordering.measured(offers_df, SERIES_KEY).split:
        latest_timestamps = offers_df.groupBy(*SERIES_KEY).agg(
            *aliased_columns(timestamp_utc="max(timestamp_utc)")
        )
        return skew_join(
            offers_df, latest_timestamps.hint("shuffle_hash"), CHECK_KEY, "left_semi"
        ).select(*OFFER_COLUMNS)
    recency_rank = F.rank().over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("timestamp_utc"))
    )
    return (
        repartition_by_keys(offers_df)
        .withColumn("age", recency_rank)
        .filter("age = 1")
        .drop("age")
    )


def current_offers(log: DataFrame) -> DataFrame:
    """Return the cheapest offer from each series' latest priced check.

    Partial results can be merged by applying this function to their union.
    """
    offers_df = offers(log).select(*OFFER_COLUMNS)
    return first_row_per_group(
        repartition_by_keys(offers_df),
        SERIES_KEY,
        ["-unix_micros(timestamp_utc)", "price", "row_seq"],
    )


def best_prices(log: DataFrame) -> DataFrame:
    """Return each series' all-time lowest price and when it was first seen."""
    cheapest = first_row_per_group(
        offers(log).select(*CHECK_KEY, "price"), SERIES_KEY, ["price", "timestamp_utc"]
    )
    return cheapest.select(
        *SERIES_KEY, *aliased_columns(best_price="price", first_seen="timestamp_utc")
    )
