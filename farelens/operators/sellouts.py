"""Detect when flights sell out and whether they go back on sale."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import (
    MICROS_PER_HOUR,
    days_to_departure,
    hours_to_departure,
)
from farelens.operators.checks import (
    summarise_checks,
    filter_departure_window,
    no_results,
    offers,
)
from farelens.operators.joins import skew_join
from farelens.operators.ordering import PrecedingAggregate, Lag, Ordering
from farelens.rules import DIGEST_RULES, DigestRules
from farelens.schemas import CHECK_KEY, ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize


def find_sellout_transitions(log: DataFrame) -> DataFrame:
    """Return the empty checks that directly follow a priced check."""
    checks = Ordering.by_run(log).scan(
        _get_conclusive_checks(log),
        last_priced_at=Lag("timestamp_utc"),
        last_price=Lag("price"),
    )
    transitions = checks.filter("price IS NULL AND last_price IS NOT NULL")
    return transitions.select(
        *CHECK_KEY,
        "last_priced_at",
        "last_price",
        *aliased_columns(hours_to_departure=hours_to_departure())
    )


def find_sold_out_periods(log: DataFrame) -> DataFrame:
    """Return each period of consecutive empty checks after a priced one, with the priced check that ended it, if any."""
    last_priced = PrecedingAggregate(
        "max", "if(price IS NULL, NULL, struct(timestamp_utc, price))"
    )
    checks = Ordering.by_run(log).scan(
        _get_conclusive_checks(log), before=last_priced, previous=Lag("price")
    )
    period_aggs = aliased_columns(
        started_at="min(timestamp_utc) FILTER (WHERE price IS NULL)",
        last_empty_at="max(timestamp_utc) FILTER (WHERE price IS NULL)",
        empty_checks="count_if(price IS NULL)",
        price_before="min(before.price)",
        back_at="max(timestamp_utc) FILTER (WHERE price IS NOT NULL)",
        price_after="max(price)",
    )
    period_checks = checks.filter(
        "before IS NOT NULL AND (price IS NULL OR previous IS NULL)"
    )
    return (
        period_checks.groupBy(
            *SERIES_KEY, *aliased_columns(since="before.timestamp_utc")
        )
        .agg(*period_aggs)
        .drop("since")
    )


def sale_periods(log: DataFrame) -> DataFrame:
    """Return each series' first and last priced timestamps, and its lowest price at the last one."""
    period_aggs = aliased_columns(
        first_priced_at="min(timestamp_utc)",
        last_priced_at="max(timestamp_utc)",
        last_price="min(struct(-unix_micros(timestamp_utc), price)).price",
    )
    return offers(log).groupBy(*SERIES_KEY).agg(*period_aggs)


def compute_sale_status(log: DataFrame) -> DataFrame:
    """Return `sale_periods` with the count of `empty_checks` after the last price and their start time, `gone_since`."""
    periods = materialize(sale_periods(log), "sale-periods")
    sold_out = _aggregate_trailing_empty_checks(
        log, periods.select(*SERIES_KEY, "last_priced_at")
    ).drop("last_priced_at")
    return periods.join(sold_out, SERIES_KEY, "left").fillna(0, ["empty_checks"])


def find_sold_out_series(log: DataFrame) -> DataFrame:
    """Return the series that were on sale and have reported no results since."""
    sold_out = _aggregate_trailing_empty_checks(
        log, sale_periods(log).drop("first_priced_at")
    )
    return sold_out.withColumn("hours_to_departure", hours_to_departure("gone_since"))


def find_stale_fares(
    log: DataFrame,
    now: datetime,
    max_age: timedelta = timedelta(days=1),
    rules: DigestRules = DIGEST_RULES,
) -> DataFrame:
    """Return fares that the digest still treats as current although they are sold out or older than `max_age`."""
    status = compute_sale_status(
        filter_departure_window(log, now.date(), rules.horizon_days)
    )
    staleness_cols = aliased_columns(
        age_hours=(F.unix_micros(F.lit(now)) - F.unix_micros("last_priced_at"))
        / MICROS_PER_HOUR,
        reason=F.when(F.col("empty_checks") > 0, "sold_out").when(
            F.col("last_priced_at") < now - max_age, "old"
        ),
    )
    fares = status.select(
        *SERIES_KEY,
        *aliased_columns(price="last_price"),
        "last_priced_at",
        "empty_checks",
        *staleness_cols
    )
    return fares.filter("reason IS NOT NULL")


def estimate_sellout_survival(log: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability that a flight is still on sale, by route and days to departure.

    A series is at risk from its first price until it sells out; otherwise it is right-censored at its last price.
    """
    risk_interval_cols = aliased_columns(
        entry=days_to_departure("first_priced_at"),
        exit=days_to_departure("coalesce(gone_since, last_priced_at)"),
    )
    cohorts = (
        compute_sale_status(log)
        .groupBy(*ROUTE_KEY, *risk_interval_cols)
        .agg(*aliased_columns(series="count(*)", sold="count(gone_since)"))
    )
    risk_table = (
        cohorts.withColumn("days_out", F.explode(F.sequence("exit", "entry")))
        .groupBy(*ROUTE_KEY, "days_out")
        .agg(
            *aliased_columns(
                at_risk="sum(series)", sold_out="sum(if(days_out = exit, sold, 0))"
            )
        )
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy(F.desc("days_out"))
    return risk_table.withColumn(
        "survival", F.product(F.expr("1 - sold_out / at_risk")).over(route_window)
    )


def _aggregate_trailing_empty_checks(log: DataFrame, periods: DataFrame) -> DataFrame:
    empty_checks = no_results(log).select(*CHECK_KEY).distinct()
    trailing_checks = skew_join(empty_checks, periods, SERIES_KEY).filter(
        "timestamp_utc > last_priced_at"
    )
    return trailing_checks.groupBy(*periods.columns).agg(
        *aliased_columns(gone_since="min(timestamp_utc)", empty_checks="count(*)")
    )


def _get_conclusive_checks(log: DataFrame) -> DataFrame:
    """Return the checks that found a price or reported no results. A null `price` indicates no results."""
    return (
        summarise_checks(log)
        .filter("price IS NOT NULL OR no_results")
        .select(*CHECK_KEY, "price")
    )
