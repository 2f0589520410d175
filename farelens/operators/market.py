"""Market statistics: cross-site price comparisons, fare distributions and outliers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import utc_date
from farelens.operators.checks import filter_departure_window, offers, quotes
from farelens.operators.joins import skew_join
from farelens.operators.medians import exact_median
from farelens.operators.ordering import Ordering, RunningAggregate
from farelens.operators.portions import repartition_by_keys
from farelens.schemas import FLIGHT_KEY, ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14


def site_price_gaps(
    log: DataFrame, max_age: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compare each quote with every other site's latest quote for the flight, if it is within `max_age`.

    This is an as-of join. Each quote is replicated into the timeline of every site that sells the flight,
    where that site's latest quote is forward-filled. This avoids a pairwise self-join of the quotes.
    """

    def with_other_quotes(df: DataFrame, by_flight: Ordering) -> DataFrame:
        if by_flight.split:
            replicated = by_flight.join(
                df,
                df.select(*FLIGHT_KEY, *aliased_columns(other_site="site")).distinct(),
                "inner",
            )
        else:
            repartitioned = repartition_by_keys(
                df, FLIGHT_KEY, size="count(*) * count(DISTINCT site)"
            )
            with_sellers = repartitioned.withColumn(
                "sellers", F.collect_set("site").over(Window.partitionBy(*FLIGHT_KEY))
            )
            replicated = with_sellers.select(
                *df.columns, F.explode("sellers").alias("other_site")
            )
        replicated = replicated.withColumn("visiting", F.expr("site != other_site"))
        timelines = Ordering(
            [*FLIGHT_KEY, "other_site"], ["timestamp_utc", "visiting"], by_flight.split
        )
        return timelines.scan(
            replicated,
            other=RunningAggregate(
                "max", "if(visiting, NULL, struct(timestamp_utc, price))"
            ),
        )

    quotes_df = materialize(quotes(log.dropna(subset=FLIGHT_KEY)), "quotes")
    matched = Ordering.measured(quotes_df, FLIGHT_KEY).apply(
        quotes_df, with_other_quotes
    )
    age = "unix_micros(timestamp_utc) - unix_micros(other.timestamp_utc)"
    recent = matched.filter(
        f"visiting AND {age} <= {max_age // timedelta(microseconds=1)}"
    )
    aggregates = aliased_columns(
        comparisons="count(*)",
        cheaper="count_if(price < other.price)",
        tied="count_if(price = other.price)",
        mean_ratio="avg(price / other.price)",
    )
    return recent.groupBy("site", "other_site").agg(*aggregates)


def find_price_outliers(
    log: DataFrame, deviations: float = 6, min_share: float = 0.5, min_offers: int = 6
) -> DataFrame:
    """Find offers that differ from their flight's median by more than both `deviations` MADs and `min_share` of it."""
    offers_df = offers(log)
    price_counts = materialize(
        offers_df.groupBy(*FLIGHT_KEY, "price").agg(
            *aliased_columns(offers="count(*)")
        ),
        "price-counts",
    )
    by_flight = Ordering.measured(price_counts, FLIGHT_KEY)
    medians = exact_median(
        price_counts,
        by_flight,
        "price",
        "median_price",
        "offers",
        aliased_columns(total="sum(offers)"),
    )
    medians = materialize(medians.filter(f"total >= {min_offers}"), "flight-medians")
    abs_deviation = "abs(price - median_price)"
    median_deviations = exact_median(
        by_flight.join(price_counts, medians, "inner"),
        by_flight,
        abs_deviation,
        "mad",
        "offers",
    )
    flight_stats = materialize(
        medians.join(median_deviations, FLIGHT_KEY), "usual-fares"
    )
    outliers = skew_join(offers_df, flight_stats, FLIGHT_KEY).filter(
        f"{abs_deviation} > greatest({deviations}D * mad, {min_share}D * median_price)"
    )
    side = aliased_columns(side="if(price < median_price, 'low', 'high')")
    return outliers.select(
        "row_seq", *SERIES_KEY, "price", "median_price", "mad", *side
    )


def estimate_route_quantiles(
    log: DataFrame, today: date, days: int = 20, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each route's p10, p50 and p90 fares using quantile sketches that merge map-side."""
    quantiles_sql = (
        f"percentile_approx(price, array(0.1, 0.5, 0.9), {int(1 / rank_error)})"
    )
    route_stats = (
        offers(filter_departure_window(log, today, days))
        .groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(offers="count(*)", levels=quantiles_sql))
    )
    return route_stats.select(
        *ROUTE_KEY,
        "offers",
        *aliased_columns(p10="levels[0]", p50="levels[1]", p90="levels[2]"),
    )


def find_common_fares(log: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find the prices that make up at least `min_share` of their route's offers.

    Fares have low cardinality, which makes map-side counting cheap, so the estimates are exact counts.
    """
    offers_df = offers(log)
    price_counts = offers_df.groupBy(*ROUTE_KEY, "price").agg(
        *aliased_columns(estimated_offers="count(*)")
    )
    route_totals = offers_df.groupBy(*ROUTE_KEY).agg(
        *aliased_columns(route_offers="count(*)")
    )
    return skew_join(price_counts, route_totals, ROUTE_KEY).filter(
        f"estimated_offers >= route_offers * {min_share}D"
    )


def build_daily_flight_sketches(log: DataFrame) -> DataFrame:
    """Return the offer count and a HyperLogLog sketch of the priced flights for each site and day."""
    flight_counts = (
        offers(log)
        .groupBy(
            "site",
            *aliased_columns(check_date=utc_date(), flight=F.xxhash64(*FLIGHT_KEY)),
        )
        .count()
    )
    aggregates = aliased_columns(
        offers="sum(count)", flights=f"hll_sketch_agg(flight, {_SKETCH_BITS})"
    )
    return flight_counts.groupBy("site", "check_date").agg(*aggregates)


def estimate_distinct_flights(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct flights per site for each day and its trailing window, using only the daily sketches."""
    trailing_window = (
        Window.partitionBy("site")
        .orderBy(F.unix_date("check_date"))
        .rangeBetween(1 - days, 0)
    )
    estimates = aliased_columns(
        day_series="hll_sketch_estimate(flights)",
        week_series=F.hll_sketch_estimate(
            F.hll_union_agg("flights").over(trailing_window)
        ),
    )
    return sketches.select("site", "check_date", "offers", *estimates)
