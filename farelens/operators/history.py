"""Price history per series: summaries, chart points, validity intervals and daily OHLC bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import hours_to_departure, utc_date
from farelens.functions.prices import IS_NO_RESULTS, IS_OFFER
from farelens.operators.checks import (
    ROUTE_LABEL,
    summarise_checks,
    check_prices,
    daily_lows,
    offers,
    quotes,
)
from farelens.operators.ordering import ROW_NUMBER, Lag, Ordering, RunningAggregate
from farelens.schemas import CHECK_KEY, ROUTE_KEY, SERIES_KEY


def series_summary(log: DataFrame) -> DataFrame:
    """Return each series' price range, offer count and hours to departure at its latest empty search."""
    aggregates = aliased_columns(
        min_price=f"min(price) FILTER (WHERE {IS_OFFER})",
        max_price=f"max(price) FILTER (WHERE {IS_OFFER})",
        offers=f"count_if({IS_OFFER})",
        no_results_hours=F.min(F.when(F.expr(IS_NO_RESULTS), hours_to_departure())),
    )
    return (
        log.filter(f"{IS_OFFER} OR {IS_NO_RESULTS}")
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(route=ROUTE_LABEL), *aggregates)
    )


def get_price_ranges(summary: DataFrame) -> DataFrame:
    """Return the price range of each series with offers in a `series_summary`, cheapest first."""
    ranges = summary.filter("offers > 0").select(
        *SERIES_KEY, "route", "min_price", "max_price", "offers"
    )
    return ranges.orderBy("min_price", *SERIES_KEY)


def get_no_results_lead_times(summary: DataFrame) -> DataFrame:
    """Return the series in a `series_summary` that had an empty search, closest to departure first."""
    lead_times = summary.filter("no_results_hours IS NOT NULL").select(
        *SERIES_KEY, "route", "no_results_hours"
    )
    return lead_times.orderBy("no_results_hours", *SERIES_KEY)


def build_price_lists(log: DataFrame) -> DataFrame:
    """Collect each series' cheapest price per check into an array, oldest first.

    The array has one element per run, regardless of the series' row count. It is an export format: the
    rules use `check_prices`, which holds the same history with one row per element.
    """
    aggregates = aliased_columns(
        checks="count(*)",
        first_check="min(timestamp_utc)",
        last_check="max(timestamp_utc)",
        best_price="min(price)",
        prices="sort_array(collect_list(struct(timestamp_utc, price))).price",
    )
    return check_prices(log).groupBy(*SERIES_KEY).agg(*aggregates)


def build_chart_points(log: DataFrame) -> DataFrame:
    """Return one chart point per offer, with each series' points contiguous and in time order."""

    def number_points(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.arrange(ordering.scan(df, point_no=ROW_NUMBER))

    by_series = Ordering.measured(log, SERIES_KEY, ["timestamp_utc", "row_seq"])
    points = by_series.apply(
        offers(log).select(*CHECK_KEY, "row_seq", "price"), number_points
    )
    chart_name = aliased_columns(
        chart="concat('chart_', site, '_', origin, '-', destination, '_', string(flight_date))"
    )
    lead_time = aliased_columns(hours_to_departure=hours_to_departure())
    return points.select(
        "row_seq", *chart_name, "point_no", "timestamp_utc", "price", *lead_time
    )


def build_fare_intervals(log: DataFrame) -> DataFrame:
    """Merge consecutive checks with the same cheapest price into intervals; unpriced intervals have a null price."""

    def merge_consecutive_checks(
        checks: DataFrame, newest_first: Ordering
    ) -> DataFrame:
        with_next = newest_first.scan(
            checks, next_at=Lag("timestamp_utc"), next_price=Lag("price")
        )
        with_valid_to = newest_first.scan(
            with_next,
            valid_to=RunningAggregate("min", "if(price <=> next_price, NULL, next_at)"),
        )
        aggregates = aliased_columns(
            valid_from="min(timestamp_utc)",
            last_seen="max(timestamp_utc)",
            checks="count(*)",
        )
        return with_valid_to.groupBy(*SERIES_KEY, "valid_to", "price").agg(*aggregates)

    intervals = (
        Ordering.by_run(log)
        .reversed()
        .apply(
            summarise_checks(log).select(*CHECK_KEY, "price"), merge_consecutive_checks
        )
    )
    return intervals.select(
        *SERIES_KEY, "valid_from", "valid_to", "last_seen", "price", "checks"
    )


def daily_price_bars(log: DataFrame) -> DataFrame:
    """Compute daily OHLC bars per series, forward-filling the close on days without quotes."""
    aggregates = aliased_columns(
        checks="count(*)",
        open_price="min_by(price, timestamp_utc)",
        high_price="max(price)",
        low_price="min(price)",
        close_price="max_by(price, timestamp_utc)",
    )
    bars = (
        quotes(log).groupBy(*SERIES_KEY, utc_date().alias("quoted_on")).agg(*aggregates)
    )
    next_quote_date = F.lead("quoted_on").over(
        Window.partitionBy(*SERIES_KEY).orderBy("quoted_on")
    )
    intervals = bars.withColumn(
        "until", F.coalesce(F.date_sub(next_quote_date, 1), "quoted_on")
    )
    daily_bars = intervals.withColumn(
        "check_date", F.explode(F.sequence("quoted_on", "until"))
    )
    gap_defaults = {
        "checks": "0",
        "open_price": "NULL",
        "high_price": "NULL",
        "low_price": "NULL",
    }
    bar_exprs = {
        name: f"if(check_date = quoted_on, {name}, {default})"
        for name, default in gap_defaults.items()
    }
    return daily_bars.select(
        *SERIES_KEY, "check_date", *aliased_columns(**bar_exprs), "close_price"
    )


def compute_route_price_index(log: DataFrame) -> DataFrame:
    """Compute a chained price index per route from the series priced on two consecutive days."""
    by_day = Window.partitionBy(*SERIES_KEY).orderBy("check_date")
    is_consecutive_day = F.datediff("check_date", F.lag("check_date").over(by_day)) == 1
    log_ratio = F.when(
        is_consecutive_day, F.log(F.col("low") / F.lag("low").over(by_day))
    )
    matched = (
        daily_lows(log).withColumn("change", log_ratio).filter("change IS NOT NULL")
    )
    daily_changes = matched.groupBy(*ROUTE_KEY, "check_date").agg(
        *aliased_columns(matched_series="count(*)", change="avg(change)")
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy(*ROUTE_KEY).orderBy("check_date")
    )
    index_columns = aliased_columns(
        day_ratio="exp(change)", price_index=F.exp(cumulative_change) * 100
    )
    return daily_changes.select(
        *ROUTE_KEY, "check_date", "matched_series", *index_columns
    )
