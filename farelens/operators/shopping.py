"""Compare the fares currently on sale to support booking decisions.

Unlike the digest, these queries use each series' latest check even if it returned no results, so a sold-out
site contributes no fare.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.prices import IS_POSITIVE_OFFER
from farelens.operators.checks import (
    filter_departure_window,
    first_row_per_group,
    positive_offers,
)
from farelens.operators.numbering import rank_small_result
from farelens.operators.search_plan import explode_route_dates
from farelens.schemas import CHECK_KEY, FLIGHT_KEY, ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize

_PRICE_ON_SALE = f"if({IS_POSITIVE_OFFER}, price, NULL)"
_NEWEST_THEN_CHEAPEST = ["-unix_micros(timestamp_utc)", "price IS NULL", "price"]


def get_fares_on_sale(log: DataFrame, today: date, horizon_days: int) -> DataFrame:
    """Return the lowest price on sale per route and flight date, across all sites."""
    prices = filter_departure_window(log, today, horizon_days).select(
        *CHECK_KEY, *aliased_columns(price=_PRICE_ON_SALE)
    )
    latest_prices = first_row_per_group(
        prices, SERIES_KEY, _NEWEST_THEN_CHEAPEST
    ).filter("price IS NOT NULL")
    return latest_prices.groupBy(*FLIGHT_KEY).agg(*aliased_columns(price="min(price)"))


def build_fare_calendar(
    log: DataFrame, routes: DataFrame, today: date, horizon_days: int = 20
) -> DataFrame:
    """Return the availability status and the cheapest current offer, if any, for each tracked route and date."""
    prices = filter_departure_window(log, today, horizon_days).select(
        *CHECK_KEY, "row_seq", "airline", *aliased_columns(price=_PRICE_ON_SALE)
    )
    latest_prices = first_row_per_group(
        prices, SERIES_KEY, [*_NEWEST_THEN_CHEAPEST, "row_seq"]
    )
    cheapest_offer_sql = "min(struct(price, timestamp_utc AS seen_at, row_seq, site, airline)) FILTER (WHERE price IS NOT NULL)"
    checked_flights = latest_prices.groupBy(*FLIGHT_KEY).agg(
        *aliased_columns(offer=cheapest_offer_sql, checked="true")
    )
    calendar = explode_route_dates(
        routes.select(*ROUTE_KEY).distinct(),
        today,
        today + timedelta(days=horizon_days),
    )
    status_sql = "CASE WHEN offer IS NOT NULL THEN 'priced' WHEN checked THEN 'unavailable' ELSE 'unchecked' END"
    offer_cols = ["offer.price", "offer.site", "offer.airline", "offer.seen_at"]
    return calendar.join(checked_flights, FLIGHT_KEY, "left").select(
        *FLIGHT_KEY, *aliased_columns(status=status_sql), *offer_cols
    )


def compute_flexible_date_savings(
    log: DataFrame, today: date, horizon_days: int = 20, flex_days: int = 3
) -> DataFrame:
    """Compare each fare with the cheapest on its route within +/- `flex_days` days, breaking ties by nearest date."""
    flex_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-flex_days, flex_days)
    )
    nearby_fares = F.collect_list(F.struct("price", "flight_date")).over(flex_window)
    best_fare_sql = """array_min(transform(nearby, other -> struct(
        other.price AS best_price, abs(datediff(other.flight_date, flight_date)), other.flight_date AS best_date
    )))"""
    comparison = (
        get_fares_on_sale(log, today, horizon_days)
        .withColumn("nearby", nearby_fares)
        .withColumn("best", F.expr(best_fare_sql))
    )
    saving = aliased_columns(saving="price - best.best_price")
    return comparison.select(
        *FLIGHT_KEY, "price", "best.best_date", "best.best_price", *saving
    )


def compute_backup_route_savings(
    log: DataFrame, routes: DataFrame, today: date, horizon_days: int = 20
) -> DataFrame:
    """Compare the top-priority destination with the cheapest other listed destination, per origin and date."""
    main_destinations = routes.groupBy("origin").agg(
        *aliased_columns(main_destination="min_by(destination, priority)")
    )
    route_priorities = (
        routes.groupBy(*ROUTE_KEY)
        .agg(*aliased_columns(priority="min(priority)"))
        .join(main_destinations, "origin")
    )
    fare_aggs = aliased_columns(
        main_price="min(price) FILTER (WHERE destination = main_destination)",
        backup="min(struct(price, priority, destination)) FILTER (WHERE destination != main_destination)",
    )
    group_keys = ["origin", "flight_date", "main_destination"]
    comparison = (
        get_fares_on_sale(log, today, horizon_days)
        .join(route_priorities, ROUTE_KEY)
        .groupBy(*group_keys)
        .agg(*fare_aggs)
    )
    backup_cols = aliased_columns(
        backup_destination="backup.destination",
        backup_price="backup.price",
        saving="main_price - backup.price",
    )
    return comparison.filter("backup IS NOT NULL").select(
        *group_keys, "main_price", *backup_cols
    )


def find_round_trip_fares(
    log: DataFrame,
    today: date,
    horizon_days: int = 20,
    min_stay: int = 2,
    max_stay: int = 14,
) -> DataFrame:
    """Pair each outbound fare with its cheapest return. Each fare is also emitted as a return leg of the reverse route."""
    stack_legs_sql = """stack(2,
        origin, destination, price, NULL,
        destination, origin, NULL, struct(price AS return_price, flight_date AS return_date)
    ) AS (origin, destination, out_price, way_back)"""
    legs = get_fares_on_sale(log, today, horizon_days + max_stay).selectExpr(
        "flight_date", stack_legs_sql
    )
    return_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(min_stay, max_stay)
    )
    return_cols = aliased_columns(
        best=F.min("way_back").over(return_window),
        return_options=F.count("way_back").over(return_window),
    )
    trips = filter_departure_window(
        legs.select("*", *return_cols), today, horizon_days
    ).filter("out_price IS NOT NULL AND best IS NOT NULL")
    total_price = aliased_columns(total_price="out_price + best.return_price")
    return trips.select(
        *FLIGHT_KEY,
        "out_price",
        "best.return_date",
        "best.return_price",
        *total_price,
        "return_options",
    )


def find_top_price_drops(log: DataFrame, now: datetime, top_n: int = 100) -> DataFrame:
    """Return the `top_n` upcoming series with the largest percentage price drop over the last 24 hours."""
    upcoming_offers = positive_offers(log).filter(
        (F.col("flight_date") >= now.date()) & (F.col("timestamp_utc") <= now)
    )
    latest_price_template = (
        "(min(struct(-unix_micros(timestamp_utc), price)) FILTER (WHERE {})).price"
    )
    price_drops = (
        upcoming_offers.withColumn(
            "old", F.col("timestamp_utc") <= now - timedelta(days=1)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *aliased_columns(
                old_price=latest_price_template.format("old"),
                price=latest_price_template.format("NOT old"),
            )
        )
        .filter("price < old_price")
        .withColumn("ratio", F.expr("price / old_price"))
    )
    ranked = rank_small_result(
        price_drops.orderBy("ratio", *SERIES_KEY).limit(top_n), "ratio", *SERIES_KEY
    )
    return ranked.select(
        "position",
        *SERIES_KEY,
        "old_price",
        "price",
        *aliased_columns(fall_pct="(1 - ratio) * 100"),
    )


def find_cheapest_connections(
    log: DataFrame, routes: DataFrame, today: date, horizon_days: int = 20
) -> DataFrame:
    """Find the cheapest sequence of one-way fares from the top-priority origin to every reachable airport.

    Each iteration extends the previous iteration's journeys by one leg and prunes dominated journeys, where
    another reaches the same airport no later and at no higher price. Legs depart on strictly increasing dates,
    so each airport keeps at most one journey per day and there are at most `horizon_days` iterations.
    """
    source_airport = F.lit(routes.agg(F.min_by("origin", "priority")).first()[0]).cast(
        "string"
    )
    fares = materialize(
        get_fares_on_sale(log, today, horizon_days).filter(
            F.col("destination") != source_airport
        ),
        "fares",
    )
    direct_fares = fares.filter(F.col("origin") == source_airport)
    end_date = today + timedelta(days=horizon_days)
    journeys = direct_fares.select(
        "destination",
        *aliased_columns(arrival_date="flight_date", total_price="price", legs="1"),
    )
    for leg_count in range(1, horizon_days + 1):
        frontier = journeys.filter(
            (F.col("legs") == leg_count) & (F.col("arrival_date") < end_date)
        )
        if frontier.isEmpty():
            break
        extended_journeys = _add_leg(frontier, fares, end_date).withColumn(
            "legs", F.lit(leg_count + 1)
        )
        journeys = materialize(
            _prune_dominated_journeys(journeys.unionByName(extended_journeys)),
            "journeys",
        )
    sort_cols = ["total_price", "legs", "arrival_date"]
    direct_prices = direct_fares.groupBy("destination").agg(
        *aliased_columns(direct_price="min(price)")
    )
    best_journeys = first_row_per_group(journeys, ["destination"], sort_cols).select(
        "destination", *sort_cols
    )
    return best_journeys.join(direct_prices, "destination", "left")


def _add_leg(journeys: DataFrame, fares: DataFrame, end_date: date) -> DataFrame:
    """Extend the journeys by one leg, using only the cheapest journey per connecting airport and departure date."""
    departure_dates = F.explode(
        F.sequence(F.date_add("arrival_date", 1), F.lit(end_date))
    )
    connections = journeys.select(
        "total_price",
        *aliased_columns(origin="destination", flight_date=departure_dates),
    )
    cheapest_connections = connections.groupBy("origin", "flight_date").agg(
        *aliased_columns(spent="min(total_price)")
    )
    arrivals = cheapest_connections.join(fares, ["origin", "flight_date"]).groupBy(
        "destination", *aliased_columns(arrival_date="flight_date")
    )
    return arrivals.agg(*aliased_columns(total_price="min(spent + price)"))


def _prune_dominated_journeys(journeys: DataFrame) -> DataFrame:
    """Keep the journeys that outrank, by price and then leg count, all others reaching the same airport no later."""
    arrival_window = Window.partitionBy("destination").orderBy(
        "arrival_date", "total_price", "legs"
    )
    best_preceding = F.min(F.struct("total_price", "legs")).over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    comparison = journeys.withColumn("to_beat", best_preceding)
    return comparison.filter(
        "to_beat IS NULL OR struct(total_price, legs) < to_beat"
    ).drop("to_beat")
