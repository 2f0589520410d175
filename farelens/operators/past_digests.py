"""Point-in-time digests, built only from the data observed up to each time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import MICROS_PER_DAY, midnight_micros, utc_date
from farelens.operators.checks import (
    cheapest_per_group,
    check_prices,
    filter_departure_window,
    first_row_per_group,
    offers,
)
from farelens.operators.joins import skew_join
from farelens.operators.ordering import Lag, Ordering
from farelens.operators.spans import aggregate_covering_spans
from farelens.operators.trends import (
    TREND_COLUMNS,
    get_closing_state,
    with_trend_labels,
    with_flight_history,
)
from farelens.rules import DIGEST_RULES, DigestRules
from farelens.schemas import CHECK_KEY, FLIGHT_KEY, ROUTE_KEY, SERIES_KEY


def backfill_daily_digests(
    log: DataFrame,
    start_date: date,
    end_date: date,
    hour: int = 6,
    rules: DigestRules = DIGEST_RULES,
) -> DataFrame:
    """Build the route digest as of `hour` UTC on each day from `start_date` to `end_date`, inclusive.

    To avoid replicating the log per day, it is reduced to the state after each day's observations. Each
    state is then forward-filled across digest dates until the next one supersedes it.
    """
    next_digest_date = F.date_add(
        utc_date(f"timestamp_seconds(unix_seconds(timestamp_utc) - {hour * 3600})"), 1
    )
    known_from = F.greatest(
        next_digest_date,
        F.lit(start_date),
        F.date_sub("flight_date", rules.horizon_days),
    )
    last_digest_date = F.least("flight_date", F.lit(end_date))
    offers_df = offers(
        filter_departure_window(
            log, start_date, (end_date - start_date).days + rules.horizon_days
        )
    )
    offers_df = offers_df.filter(known_from <= last_digest_date).select(
        *CHECK_KEY, "price", "row_seq"
    )

    def forward_fill_daily(states: DataFrame, keys: list[str]) -> DataFrame:
        superseded_on = F.lead("known_from").over(
            Window.partitionBy(*keys).orderBy("known_from")
        )
        intervals = states.withColumn(
            "until", F.least(F.date_sub(superseded_on, 1), last_digest_date)
        )
        daily_states = intervals.withColumn(
            "digest_date", F.explode(F.sequence("known_from", "until"))
        )
        return daily_states.drop("known_from", "until")

    newest_first = ["-unix_micros(timestamp_utc)", "price", "row_seq"]
    latest_offers = first_row_per_group(
        offers_df.withColumn("known_from", known_from),
        [*SERIES_KEY, "known_from"],
        newest_first,
    )
    cheapest_offers = cheapest_per_group(
        forward_fill_daily(latest_offers, SERIES_KEY), ["digest_date", *ROUTE_KEY]
    )

    history = with_flight_history(
        check_prices(offers_df, FLIGHT_KEY),
        Ordering.by_run(offers_df, FLIGHT_KEY),
        rules,
    )
    states = get_closing_state(
        history.withColumn("known_from", known_from), "known_from"
    )
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("known_from")
    trends = with_trend_labels(
        states.withColumn("low_check", F.max("low_check").over(flight_window))
    )
    digests = cheapest_offers.join(
        forward_fill_daily(trends, FLIGHT_KEY), ["digest_date", *FLIGHT_KEY]
    )
    return digests.select("digest_date", *FLIGHT_KEY, "price", *TREND_COLUMNS)


def with_headlines_as_of_request(
    log: DataFrame, requests: DataFrame, rules: DigestRules = DIGEST_RULES
) -> DataFrame:
    """Add the offer count and the cheapest current fare to each request, as of its `received_at`.

    An offer counts once it has been observed and its flight is within the horizon, until the end of the
    flight date. It is current until the series' next priced check.
    """
    flight_day_start = midnight_micros("flight_date")
    visible_from = F.greatest(
        F.unix_micros("timestamp_utc"),
        flight_day_start - rules.horizon_days * MICROS_PER_DAY,
    )
    flight_day_end = flight_day_start + MICROS_PER_DAY

    offers_df = offers(log).select(*CHECK_KEY, "price", "row_seq")
    checks = (
        Ordering.by_run(log)
        .reversed()
        .scan(
            cheapest_per_group(offers_df, CHECK_KEY), replaced_at=Lag("timestamp_utc")
        )
    )
    fare_span_columns = aliased_columns(
        first=visible_from,
        last=F.least(F.unix_micros("replaced_at"), flight_day_end) - 1,
        fare=F.struct("price", "timestamp_utc", "row_seq", *SERIES_KEY),
    )
    offer_counts = offers_df.groupBy("flight_date", "timestamp_utc").count()
    spans = checks.select(*fare_span_columns).unionByName(
        offer_counts.select(
            *aliased_columns(
                first=visible_from, last=flight_day_end - 1, offers="count"
            )
        ),
        allowMissingColumns=True,
    )
    timed_requests = requests.withColumn("instant", F.unix_micros("received_at"))
    enriched_requests = skew_join(
        timed_requests,
        aggregate_covering_spans(spans, timed_requests, fare="min", offers="sum"),
        ["instant"],
    )
    fare_columns = [f"fare.{name}" for name in (*SERIES_KEY, "price")]
    return enriched_requests.select(
        *requests.columns, *aliased_columns(offers="coalesce(offers, 0)"), *fare_columns
    )
