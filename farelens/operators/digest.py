"""Build the fare digest and its sections."""

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import weekday_name
from farelens.functions.messages import format_digest_line
from farelens.operators.checks import (
    cheapest_per_group,
    current_offers,
    filter_departure_window,
    offers,
)
from farelens.operators.medians import exact_median
from farelens.operators.numbering import add_global_row_numbers, rank_small_result
from farelens.operators.ordering import ROW_NUMBER, Ordering, get_group_limit
from farelens.operators.trends import TREND_COLUMNS, compute_trend_and_floor
from farelens.rules import DIGEST_RULES, DigestRules
from farelens.schemas import FLIGHT_KEY, ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize
from farelens.sources.tables import create_empty_df

FARE_COLUMNS = [*FLIGHT_KEY, "airline", "price", "currency"]

# Sections in display order. The first two only appear on their own, and the last replaces `weekdays`.
SECTIONS = [
    "no_prices",
    "no_flights",
    "count",
    "next_days",
    "cheapest_now",
    "by_route",
    "medians",
    "weekdays",
    "too_few_dates",
]
_FACT_FIELDS = (
    "origin string, destination string, flight_date date, weekday string, airline string, price double, "
    "currency string, n bigint, trend string, low double, floor_index bigint, checks_since_low bigint"
)
DIGEST_SCHEMA = f"section string, position bigint, {_FACT_FIELDS}, line string"


@dataclass(frozen=True)
class Horizon:
    """Digest inputs for flights in the upcoming departure window.

    Each DataFrame may hold raw offers or the pre-aggregated form that a stream keeps as state.
    """

    today: date
    rules: DigestRules
    # The cheapest offer from each series' latest priced check.
    current: DataFrame
    # Flight, price and the number of `offers` at that price.
    fares: DataFrame
    # Flight, run and price, including at least the lowest price of each run.
    history: DataFrame

    @classmethod
    def of(
        cls, log: DataFrame, today: date, rules: DigestRules = DIGEST_RULES
    ) -> "Horizon":
        offers_df = offers(filter_departure_window(log, today, rules.horizon_days))
        fares = offers_df.select(*FLIGHT_KEY, "price", *aliased_columns(offers="1L"))
        return cls(
            today,
            rules,
            current_offers(offers_df),
            fares,
            offers_df.select(*FLIGHT_KEY, "timestamp_utc", "price"),
        )

    @classmethod
    def condensed(
        cls, log: DataFrame, today: date, rules: DigestRules = DIGEST_RULES
    ) -> "Horizon":
        """Build all three inputs in one log scan, materializing a row per series and fare, and per flight and run."""
        fare_keys = [*SERIES_KEY, "price", "airline", "currency"]
        run_keys = [*FLIGHT_KEY, "timestamp_utc"]
        # Pack the timestamp and `row_seq` into one decimal to find a fare's first row in its latest run.
        # A struct would force a sort-based aggregation of the log.
        shifted_timestamp = f"CAST(unix_micros(timestamp_utc) AS decimal(18)) * {2**64}"
        agg_exprs = aliased_columns(
            of_run="grouping(timestamp_utc) = 0",
            seen_at="max(timestamp_utc)",
            low="min(price)",
            offers="count(*)",
            row_seq=f"bigint({shifted_timestamp.replace('timestamp_utc', 'max(timestamp_utc)')} - max({shifted_timestamp} - row_seq))",
        )
        grouped = offers(
            filter_departure_window(log, today, rules.horizon_days)
        ).groupingSets([fare_keys, run_keys], *fare_keys, "timestamp_utc")
        aggregated = grouped.agg(*agg_exprs).drop("timestamp_utc", "price")
        aggregated = materialize(
            aggregated.withColumnsRenamed({"seen_at": "timestamp_utc", "low": "price"}),
            "horizon",
        )
        fares = aggregated.filter("NOT of_run")
        history = aggregated.filter("of_run").select(*run_keys, "price")
        return cls(
            today,
            rules,
            current_offers(fares),
            fares.select(*FLIGHT_KEY, "price", "offers"),
            history,
        )


def flight_totals(horizon: Horizon) -> DataFrame:
    """Return each flight's offer count (`offers`) and sum of prices (`total`)."""
    return horizon.fares.groupBy(*FLIGHT_KEY).agg(
        *aliased_columns(total="sum(price * offers)", offers="sum(offers)")
    )


def summarise_coverage(flights: DataFrame) -> DataFrame:
    """Aggregate the output of `flight_totals` into one row of offer, route and flight date counts."""
    agg_exprs = aliased_columns(
        offers="coalesce(sum(offers), 0)",
        routes="count(DISTINCT origin, destination)",
        flight_dates="count(DISTINCT flight_date)",
    )
    return flights.agg(*agg_exprs)


def cheapest_now(current_df: DataFrame) -> DataFrame:
    """Return the cheapest of all current offers."""
    return (
        current_df.orderBy("price", "timestamp_utc", "row_seq")
        .limit(1)
        .select(*FARE_COLUMNS)
    )


def cheapest_by_route(current_df: DataFrame) -> DataFrame:
    """Return each route's cheapest current offer across sites and dates."""
    return cheapest_per_group(current_df, ROUTE_KEY).select(*FARE_COLUMNS)


def get_cheapest_near_term_fares(
    current_df: DataFrame, today: date, rules: DigestRules = DIGEST_RULES
) -> DataFrame:
    return cheapest_by_route(
        filter_departure_window(current_df, today, rules.near_days)
    )


def build_route_digest(horizon: Horizon) -> DataFrame:
    """Return each route's cheapest current offer, with that flight's price trend and floor."""
    return _with_trend_columns(
        materialize(cheapest_by_route(horizon.current), "cheapest-by-route"), horizon
    )


def rank_routes_by_median_price(horizon: Horizon) -> DataFrame:
    """Rank routes by exact median offer price. Return no rows if there are too few routes to compare."""
    medians = exact_median(
        horizon.fares,
        Ordering.measured(horizon.fares, ROUTE_KEY),
        "price",
        "median_price",
        "offers",
    )
    ranked, route_count = add_global_row_numbers(
        medians, ["median_price", *ROUTE_KEY], "position"
    )
    return ranked if route_count >= horizon.rules.min_routes else ranked.limit(0)


def rank_weekdays_by_mean_price(horizon: Horizon) -> DataFrame:
    """Rank departure weekdays by mean offer price. Return no rows if there are too few flight dates."""
    means = _average_price_by_weekday(horizon.fares, "mean_price")
    ranked = rank_small_result(means, "mean_price", "weekday", dates_seen="sum(dates)")
    filtered = ranked.filter(f"dates_seen >= {horizon.rules.min_dates}")
    return filtered.select(
        "weekday", "mean_price", *aliased_columns(position="bigint(position)")
    )


def daily_digest(
    log: DataFrame, today: date, rules: DigestRules = DIGEST_RULES, brief: bool = False
) -> DataFrame:
    """Build the complete digest from a price log, one row per line."""
    lines = build_digest_lines(Horizon.condensed(log, today, rules), brief)
    if lines is None:
        return build_empty_digest(
            log.sparkSession, ever_priced=not offers(log).isEmpty(), rules=rules
        )
    return lines


def build_digest_lines(horizon: Horizon, brief: bool = False) -> DataFrame | None:
    """Return the digest lines, or None if there are no offers. `brief` selects the short form for chat replies."""
    spark = horizon.fares.sparkSession
    rules = horizon.rules
    stats = _collect_digest_stats(horizon)
    if not stats.offers:
        return None
    route_ordering = Ordering(ROUTE_KEY, [], split=False)
    if stats.busiest_route > get_group_limit(spark):
        route_ordering = Ordering.measured(horizon.fares, ROUTE_KEY, weight="offers")
    run_ordering = replace(route_ordering, keys=FLIGHT_KEY, order=["timestamp_utc"])
    current_df = materialize(
        cheapest_per_group(horizon.current, FLIGHT_KEY), "cheapest-by-flight"
    )
    sections = {
        "count": _create_count_df(spark, stats.offers),
        "next_days": get_cheapest_near_term_fares(current_df, horizon.today, rules),
        "cheapest_now": cheapest_now(current_df),
        "by_route": _with_trend_columns(
            cheapest_by_route(current_df), horizon, run_ordering
        ).withColumnRenamed("checks", "n"),
    }
    if stats.routes >= rules.min_routes:
        sections["medians"] = exact_median(
            horizon.fares, route_ordering, "price", "price", weight="offers"
        )
    if stats.flight_dates >= rules.min_dates:
        sections["weekdays"] = _average_price_by_weekday(horizon.fares, "price")
    elif not brief:
        sections["too_few_dates"] = _create_count_df(spark, stats.flight_dates)
    return _assemble_sections(
        spark, sections, rules, brief, split=stats.routes > get_group_limit(spark)
    )


def build_empty_digest(
    spark: SparkSession, ever_priced: bool, rules: DigestRules = DIGEST_RULES
) -> DataFrame:
    """Build the single-line placeholder digest used when there are no offers."""
    return _assemble_sections(
        spark,
        {"no_flights" if ever_priced else "no_prices": _create_count_df(spark, None)},
        rules,
    )


def section_sort_key() -> Column:
    """Return the position of a line's section in display order."""
    return F.array_position(F.lit(SECTIONS), F.col("section"))


def _collect_digest_stats(horizon: Horizon) -> Row:
    """Collect the counts used to choose the digest's sections and their query plans."""
    route_stats = horizon.fares.groupBy(*ROUTE_KEY).agg(
        *aliased_columns(offers="sum(offers)", dates="collect_set(flight_date)")
    )
    agg_exprs = aliased_columns(
        offers="sum(offers) FILTER (WHERE pos = 0)",
        routes="count_if(pos = 0)",
        flight_dates="size(collect_set(col))",
        busiest_route="max(offers)",
    )
    return route_stats.select("offers", F.posexplode("dates")).agg(*agg_exprs).first()


def _assemble_sections(
    spark: SparkSession,
    sections: dict[str, DataFrame],
    rules: DigestRules,
    brief: bool = False,
    split: bool = False,
) -> DataFrame:
    empty_df = create_empty_df(spark, _FACT_FIELDS)
    section_dfs = (
        df.withColumn("section", F.lit(section)) for section, df in sections.items()
    )
    facts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        section_dfs,
        empty_df,
    )
    with_sort_key = facts.withColumn(
        "measure", F.expr("if(section IN ('medians', 'weekdays'), price, NULL)")
    )
    numbered = Ordering(["section"], ["measure", *ROUTE_KEY, "weekday"], split).scan(
        with_sort_key, position=ROW_NUMBER
    )
    line = format_digest_line(rules.near_days, rules.horizon_days, brief)
    return numbered.select("section", "position", *empty_df.columns, line.alias("line"))


def _create_count_df(spark: SparkSession, count: int | None) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.lit(count).cast("bigint").alias("n")
    )


def _with_trend_columns(
    cheapest_fares: DataFrame, horizon: Horizon, ordering: Ordering | None = None
) -> DataFrame:
    trends = compute_trend_and_floor(
        horizon.history, horizon.rules, cheapest_fares, ordering
    )
    return cheapest_fares.join(trends, FLIGHT_KEY).select(*FARE_COLUMNS, *TREND_COLUMNS)


def _average_price_by_weekday(fares: DataFrame, output_col: str) -> DataFrame:
    daily_totals = fares.groupBy("flight_date").agg(
        *aliased_columns(total="sum(price * offers)", offers="sum(offers)")
    )
    by_weekday = daily_totals.groupBy(weekday_name().alias("weekday"))
    return by_weekday.agg(
        *aliased_columns(**{output_col: "sum(total) / sum(offers)"}, dates="count(*)")
    )
