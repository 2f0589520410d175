"""Track individual flights across a series' checks, although pages show no flight number.

A flight never changes airline, so each airline's offers are compared with those from its previous sighting.
Offers with equal prices match first. Of the rest, an old and a new price match if they are mutual nearest
neighbours, or else if they have the same descending price rank, each within a tolerance. Matched offers are
linked in price order; unmatched offers are removed or new flights.

A *strand* is a run of sightings in which a flight keeps its price rank within its airline. A flight is a connected
component of strands. Only series too large for one task use strands. All others are shuffled once and use `flight_links`.
"""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.operators.checks import offers
from farelens.operators.components import connected_components
from farelens.operators.flight_links import with_flight_links
from farelens.operators.ordering import (
    ROW_NUMBER,
    PrecedingAggregate,
    Lag,
    Ordering,
    RunningAggregate,
)
from farelens.operators.portions import repartition_by_keys
from farelens.schemas import CHECK_KEY, ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize

_AIRLINE_KEYS = [*SERIES_KEY, "airline"]
# Maximum fare change between two checks, as a fraction of the lower price, for nearest-price and rank matches.
_NEAR_TOLERANCE = 0.25
_RANK_TOLERANCE = 0.6
# Splitting a series costs a shuffle at each of many steps, so its size threshold is ten times the usual group limit.
_OFFER_WEIGHT = "0.1D"


def offer_lineage(log: DataFrame) -> DataFrame:
    """Link each offer to a flight. Identical offers are distinct flights and keep their order across checks.

    `flight_id` is the `row_seq` at which the flight was first seen, and `event` compares it with its last
    sighting. When a check's lowest price differs from the previous check's, its cheapest offer has that
    `previous_low` and the `cause`: 'repriced_up', 'repriced_down', 'sold_out' or 'cheaper_flight'.
    """
    offers_df = offers(log).select("row_seq", *CHECK_KEY, "airline", "price")
    by_series = Ordering.measured(
        log, SERIES_KEY, ["timestamp_utc", "price", "row_seq"], _OFFER_WEIGHT
    )
    return by_series.apply(offers_df, _link_flights)


def summarize_fare_change_causes(lineage: DataFrame) -> DataFrame:
    """Count lowest-price changes per route and cause, with a geometric mean percentage that ignores zero prices."""
    aggregates = aliased_columns(
        changes="count(*)",
        mean_change_pct="(exp(avg(ln(try_divide(price, previous_low)))) - 1) * 100",
    )
    return (
        lineage.filter("cause IS NOT NULL")
        .groupBy(*ROUTE_KEY, "cause")
        .agg(*aggregates)
    )


def _link_flights(priced: DataFrame, by_series: Ordering) -> DataFrame:
    return _classify_price_changes(
        (_link_across_partitions if by_series.split else _link_within_partitions)(
            priced, by_series
        )
    )


def _link_within_partitions(priced: DataFrame, by_series: Ordering) -> DataFrame:
    df = by_series.arrange(
        by_series.scan(
            repartition_by_keys(priced),
            time_before=Lag("timestamp_utc"),
            before=Lag("price"),
        )
    )
    flags = aliased_columns(
        first="before IS NULL", lowest="NOT time_before <=> timestamp_utc"
    )
    return with_flight_links(
        df.select(*priced.columns, *flags), _NEAR_TOLERANCE, _RANK_TOLERANCE
    )


def _link_across_partitions(priced: DataFrame, by_series: Ordering) -> DataFrame:
    linked = _with_predecessors(_with_sighting_ranks(priced, by_series), by_series)
    strand_start = RunningAggregate(
        "max", "if(predecessor.rank = rank, NULL, struct(timestamp_utc, row_seq))"
    )
    by_rank = replace(by_series, keys=[*_AIRLINE_KEYS, "rank"], order=["timestamp_utc"])
    with_strands = materialize(by_rank.scan(linked, strand=strand_start), "strands")

    rank_changes = with_strands.filter("predecessor.rank != rank").select(
        *aliased_columns(row_seq="predecessor.row_seq", b="strand")
    )
    components = connected_components(
        rank_changes.join(
            with_strands.select("row_seq", *aliased_columns(a="strand")), "row_seq"
        )
    )
    flights = with_strands.join(
        components.withColumnRenamed("node", "strand"), "strand", "left"
    )
    flights = flights.select(
        *priced.columns,
        "lowest",
        *aliased_columns(flight_id="coalesce(root, strand).row_seq"),
    )
    return _with_last_sightings(flights, by_series)


def _with_sighting_ranks(priced: DataFrame, by_series: Ordering) -> DataFrame:
    """Add the airline's `sighting` number, the offer's price `rank` in it, and whether it is its check's `lowest`."""
    df = by_series.scan(priced, time_before=Lag("timestamp_utc"))
    df = replace(
        by_series, keys=[*_AIRLINE_KEYS, "timestamp_utc"], order=["price", "row_seq"]
    ).scan(df, rank=ROW_NUMBER)
    df = replace(by_series, keys=_AIRLINE_KEYS).scan(
        df, sighting=RunningAggregate("sum", "int(rank = 1)")
    )
    return df.select(
        *priced.columns,
        "rank",
        "sighting",
        *aliased_columns(lowest="NOT time_before <=> timestamp_utc"),
    )


def _with_predecessors(sightings: DataFrame, by_series: Ordering) -> DataFrame:
    """Add the `row_seq` and `rank` of the offer's `predecessor` in the previous sighting, if it has one.

    A `meeting` identifies a pair of consecutive sightings. Each offer is duplicated into two pairs: as `new`
    against the previous sighting, and as old against the next.
    """

    def pair_ordering(
        *keys: str, order: tuple[str, ...] = ("price", "row_seq")
    ) -> Ordering:
        return replace(by_series, keys=[*_AIRLINE_KEYS, "meeting", *keys], order=order)

    df = sightings.selectExpr(
        "*", "stack(2, true, sighting - 1, false, sighting) AS (new, meeting)"
    )
    df = _match_by_equal_price(df, pair_ordering("price", order=("new", "row_seq")))
    df = _match_by_nearest_price(df, pair_ordering("equal"))
    df = pair_ordering("survives", "new").reversed().scan(df, place=ROW_NUMBER)
    df = _match_by_rank(df, pair_ordering("survives", "place", order=("new",))).drop(
        "place"
    )

    df = df.withColumn(
        "lane", F.expr("struct(survives, if(equal, price, NULL) AS price)")
    )
    df = pair_ordering("lane", "new").scan(df, seat=ROW_NUMBER)
    predecessor = Lag("if(survives, struct(row_seq, rank), NULL)")
    df = pair_ordering("lane", "seat", order=("new",)).scan(df, predecessor=predecessor)
    return df.filter("new").select(*sightings.columns, "predecessor")


def _match_by_equal_price(df: DataFrame, same_price: Ordering) -> DataFrame:
    """Flag the n-th offer at a price as `equal` if the other sighting has at least n. Old offers must sort first."""
    with_counts = same_price.scan(
        df,
        olds=RunningAggregate("sum", "int(NOT new)"),
        news=RunningAggregate("sum", "int(new)"),
    )
    with_counts = same_price.reversed().scan(
        with_counts, news_ahead=RunningAggregate("sum", "int(new)")
    )
    return with_counts.select(
        *df.columns, *aliased_columns(equal="if(new, news <= olds, olds <= news_ahead)")
    )


def _match_by_nearest_price(df: DataFrame, by_price: Ordering) -> DataFrame:
    """Set `survives` for exact matches and for old and new prices that are mutual nearest neighbours within tolerance."""
    offer = "struct(price, new)"
    with_neighbours = by_price.scan(df, below=Lag(offer), far_below=Lag(offer, 2))
    with_neighbours = by_price.reversed().scan(
        with_neighbours, above=Lag(offer), far_above=Lag(offer, 2)
    )
    adjacent_offers = ["far_below", "below", offer, "above", "far_above"]
    gaps = [
        f"if({a}.new != {b}.new, {_relative_difference_sql(f'{a}.price', f'{b}.price')}, double('inf'))"
        for a, b in pairwise(adjacent_offers)
    ]
    nearest_conditions = [
        f"({gap} < {gap_below} AND {gap} <= least({gap_above}, {_NEAR_TOLERANCE}D))"
        for gap_below, gap, gap_above in (gaps[:3], gaps[1:])
    ]
    return with_neighbours.select(
        *df.columns,
        *aliased_columns(survives=" OR ".join(["equal", *nearest_conditions])),
    )


def _match_by_rank(df: DataFrame, same_rank: Ordering) -> DataFrame:
    paired = same_rank.reversed().scan(
        same_rank.scan(df, old_price=Lag("price")), new_price=Lag("price")
    )
    is_match = f"survives OR {_relative_difference_sql('price', 'coalesce(old_price, new_price)')} <= {_RANK_TOLERANCE}D"
    return paired.withColumn("survives", F.expr(is_match)).select(*df.columns)


def _relative_difference_sql(price: str, other_price: str) -> str:
    return f"coalesce(try_divide(abs({price} - {other_price}), least(abs({price}), abs({other_price}))), double('inf'))"


def _with_last_sightings(flights: DataFrame, by_series: Ordering) -> DataFrame:
    df = by_series.scan(flights, check_no=RunningAggregate("sum", "int(lowest)"))
    by_flight = replace(
        by_series, keys=[*SERIES_KEY, "flight_id"], order=["timestamp_utc"]
    )
    df = by_flight.scan(df, previous_price=Lag("price"), previous_check=Lag("check_no"))
    df = by_flight.reversed().scan(df, next_check=Lag("check_no"))
    return by_series.scan(
        df,
        last_low=PrecedingAggregate(
            "max", "if(lowest, struct(check_no, price, next_check), NULL)"
        ),
    )


def _classify_price_changes(df: DataFrame) -> DataFrame:
    """Compare each row with its flight's last sighting, and each check's lowest price with the previous check's."""
    change_columns = aliased_columns(
        event="""CASE
            WHEN previous_price IS NULL THEN 'new'
            WHEN previous_check < check_no - 1 THEN 'returned'
            WHEN price > previous_price THEN 'up'
            WHEN price < previous_price THEN 'down'
            ELSE 'same'
        END""",
        previous_low="if(lowest AND price != last_low.price, last_low.price, NULL)",
        cause="""CASE
            WHEN NOT lowest THEN NULL
            WHEN price > last_low.price THEN if(last_low.next_check = check_no, 'repriced_up', 'sold_out')
            WHEN price < last_low.price THEN if(previous_check = check_no - 1, 'repriced_down', 'cheaper_flight')
        END""",
    )
    return df.select(
        "row_seq",
        *CHECK_KEY,
        "airline",
        "price",
        "flight_id",
        "previous_price",
        *change_columns,
    )
