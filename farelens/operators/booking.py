"""Booking-time analysis: how fares change as departure approaches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import evaluate_once, aliased_columns
from farelens.functions.dates import hours_to_departure
from farelens.operators.checks import daily_lows, quotes
from farelens.operators.joins import skew_join
from farelens.operators.medians import exact_median
from farelens.operators.ordering import Ordering
from farelens.schemas import ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize

_LEAD_DAY_KEYS = [*ROUTE_KEY, "days_out"]


def lead_time_price_curve(
    log: DataFrame, step_hours: int = 12, min_quotes: int = 6
) -> DataFrame:
    """Normalize quotes by their series median and aggregate them by route and lead-time bucket."""
    quotes_df = materialize(quotes(log), "quotes")
    series_ordering = Ordering.by_run(quotes_df)
    series_medians = exact_median(
        quotes_df,
        series_ordering,
        "price",
        "typical",
        alongside=aliased_columns(length="count(*)"),
    )
    lead_hours = (F.floor(hours_to_departure() / step_hours) * step_hours).cast("int")
    joined = series_ordering.join(
        quotes_df, series_medians.filter(f"length >= {min_quotes}"), "inner"
    )
    normalized = joined.select(
        *SERIES_KEY, *aliased_columns(lead_hours=lead_hours, relative="price / typical")
    )
    normalized = materialize(normalized, "relative-quotes")
    bucket_keys = [*ROUTE_KEY, "lead_hours"]
    agg_exprs = aliased_columns(
        quotes="count(*)",
        series_count="count(DISTINCT site, flight_date)",
        mean_relative="avg(relative)",
    )
    bucket_medians = exact_median(
        normalized,
        Ordering.measured(normalized, bucket_keys),
        "relative",
        "median_relative",
    )
    return (
        normalized.groupBy(*bucket_keys)
        .agg(*agg_exprs)
        .join(bucket_medians, bucket_keys)
    )


def best_booking_lead(log: DataFrame, today: date, min_quotes: int = 6) -> DataFrame:
    """Return each route's median lead time of the lowest fare and the cost of waiting, using departed flights."""
    series_aggs = aliased_columns(
        length="count(*)",
        low="min(price)",
        low_at="max(struct(-price, timestamp_utc)).timestamp_utc",
        final="max_by(price, timestamp_utc)",
    )
    series = (
        quotes(log.filter(F.col("flight_date") < today))
        .groupBy(*SERIES_KEY)
        .agg(*series_aggs)
    )
    series = series.filter(f"length >= {min_quotes}").withColumn(
        "low_lead", hours_to_departure("low_at")
    )
    series = materialize(series, "series-lows")
    route_aggs = aliased_columns(
        series_count="count(*)",
        mean_final_ratio="avg(final / low)",
        lowest_at_end="count_if(final = low)",
    )
    route_stats = exact_median(
        series,
        Ordering.measured(series, ROUTE_KEY),
        "low_lead",
        "median_low_lead",
        alongside=route_aggs,
    )
    return route_stats.select(
        *ROUTE_KEY,
        "series_count",
        "median_low_lead",
        "mean_final_ratio",
        "lowest_at_end",
    )


def buy_price_limits(log: DataFrame, today: date) -> DataFrame:
    """Solve optimal stopping on departed flights: buy when the fare is below the expected cost of waiting a day."""
    lows = daily_lows(log.filter(F.col("flight_date") < today)).filter(
        "check_date <= flight_date"
    )
    tallies = lows.groupBy(
        *ROUTE_KEY,
        *aliased_columns(days_out="datediff(flight_date, check_date)"),
        "low",
    )
    tallies = materialize(
        tallies.agg(*aliased_columns(samples="count(*)")), "daily-lows"
    )
    route_ordering = Ordering.measured(tallies, ROUTE_KEY)
    return route_ordering.apply(
        tallies,
        lambda df, ordering: (
            _solve_by_policy_iteration
            if ordering.split
            else _solve_by_backward_induction
        )(df),
    )


def _solve_by_backward_induction(tallies: DataFrame) -> DataFrame:
    """Compute each route's buy limits backwards from its last day. All of a route's rows must fit in one task."""

    def add_day(acc: Column, day: Column) -> Column:
        def build_day_result(buy_limit: Column) -> Column:
            total_cost = F.aggregate(
                day["lows"],
                F.lit(0.0),
                lambda total, x: total + F.least(x["low"], buy_limit) * x["samples"],
            )
            policy_cols = aliased_columns(
                buy_limit=buy_limit,
                expected_cost=F.least(total_cost / day["samples"], buy_limit),
            )
            return F.struct(
                *aliased_columns(days_out=day["days_out"], samples=day["samples"]),
                *policy_cols,
            )

        return F.array_append(
            acc,
            evaluate_once(
                F.try_element_at(acc, F.lit(-1))["expected_cost"], build_day_result
            ),
        )

    days = tallies.groupBy(*_LEAD_DAY_KEYS).agg(
        *aliased_columns(
            samples="sum(samples)",
            lows="sort_array(collect_list(struct(low, samples)))",
        )
    )
    routes = days.groupBy(*ROUTE_KEY).agg(
        *aliased_columns(
            days="sort_array(collect_list(struct(days_out, samples, lows)))"
        )
    )
    initial_value = F.array().cast(
        "array<struct<days_out int, samples bigint, buy_limit double, expected_cost double>>"
    )
    return routes.select(
        *ROUTE_KEY, F.inline(F.aggregate("days", initial_value, add_day))
    )


def _solve_by_policy_iteration(tallies: DataFrame) -> DataFrame:
    """Compute the same buy limits as backward induction for routes of any size, using policy iteration.

    Each iteration reduces a day's lows to two means, one for prices below the current buy limit and one for the rest,
    and solves the reduced problem. The result is exact once no low changes group, which takes at most one iteration
    per day.
    """
    classified = tallies.withColumn("bought", F.lit(True))
    group_keys = [*_LEAD_DAY_KEYS, "bought"]
    previous_means = limits = None
    for _ in range(tallies.select("days_out").distinct().count()):
        means = classified.groupBy(*group_keys).agg(
            *aliased_columns(
                low="sum(low * samples) / sum(samples)", samples="sum(samples)"
            )
        )
        means = materialize(means, "sides")
        if (
            previous_means is not None
            and means.join(
                previous_means, [*group_keys, "samples"], "left_anti"
            ).isEmpty()
        ):
            break
        previous_means = means
        limits = _solve_by_backward_induction(means)
        classified = skew_join(
            tallies, limits.select(*_LEAD_DAY_KEYS, "buy_limit"), _LEAD_DAY_KEYS
        )
        classified = classified.withColumn(
            "bought", F.expr("buy_limit IS NULL OR low < buy_limit")
        )
    return limits
