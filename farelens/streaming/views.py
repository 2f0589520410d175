"""Streaming materialized views over the price log. Rows may be out of order or arbitrarily late; a check may span batches.

Each micro-batch is aggregated once and merged with the stored rows for the same keys. Spark's state store is unused,
so there is no watermark and memory use does not grow with the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.columns import aliased_columns
from farelens.functions.prices import IS_OFFER
from farelens.jobs.tables import (
    CURRENT_FARES,
    ROUTE_LOWS,
    RUN_HEALTH,
    SALE_EVIDENCE,
    SELLOUTS,
)
from farelens.operators.checks import summarise_checks, no_results, positive_offers
from farelens.operators.health import IS_UNHEALTHY, run_health
from farelens.operators.joins import skew_join
from farelens.operators.sellouts import sale_periods, find_sold_out_series
from farelens.schemas import CHECK_KEY, ROUTE_KEY, SERIES_KEY
from farelens.sources.scratch import materialize
from farelens.sources.store import Store, Table, Transaction
from farelens.streaming.runner import start_stream


def start_run_health(
    log: DataFrame, errors: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain health metrics per run. Either stream may lag the other; late-arriving prices clear a warning."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        runs = _union_with_stored(
            txn,
            RUN_HEALTH,
            run_health(batch_df.filter("failed IS NULL"), batch_df.filter("failed")),
        )
        totals = aliased_columns(
            **{
                name: f"sum({name})"
                for name in ("logged_rows", "offers", "no_results", "failures")
            }
        )
        txn.upsert(
            RUN_HEALTH,
            runs.groupBy("timestamp_utc")
            .agg(*totals)
            .withColumn("warn", F.expr(IS_UNHEALTHY)),
        )

    failures = errors.select("timestamp_utc", *aliased_columns(failed="true"))
    events = log.select("timestamp_utc", "price", "notes").unionByName(
        failures, allowMissingColumns=True
    )
    return start_stream("run_health", events, store, process_batch, every)


def start_route_lows(
    log: DataFrame,
    store: Store,
    length: str = "24 hours",
    slide: str = "6 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each route's minimum and mean fare over sliding windows. Late rows update their event-time windows."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        fare_aggs = aliased_columns(
            offers="count(*)", min_price="min(price)", mean_price="avg(price)"
        )
        windows = batch_df.groupBy(
            *ROUTE_KEY,
            F.window("timestamp_utc", length, slide)["start"].alias("window_start"),
        )
        merge_aggs = aliased_columns(
            offers="sum(offers)",
            min_price="min(min_price)",
            mean_price="sum(mean_price * offers) / sum(offers)",
        )
        partials = _union_with_stored(txn, ROUTE_LOWS, windows.agg(*fare_aggs))
        txn.upsert(ROUTE_LOWS, partials.groupBy(*ROUTE_LOWS.key).agg(*merge_aggs))

    return start_stream(
        "route_lows",
        positive_offers(log).select(*ROUTE_KEY, "timestamp_utc", "price"),
        store,
        process_batch,
        every,
    )


def start_current_fares(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each series' latest check and all-time low. Stored rows and new checks share the same aggregation."""

    def aggregate_by_check(df: DataFrame) -> DataFrame:
        cheapest_offer = (
            "min(struct(price, row_seq, airline)) FILTER (WHERE offers > 0)"
        )
        check_aggs = aliased_columns(
            offers="sum(offers)", best_price="min(best_price)", offer=cheapest_offer
        )
        return (
            df.groupBy(*SERIES_KEY, "checked_at")
            .agg(*check_aggs)
            .select("*", "offer.*")
            .drop("offer")
        )

    def get_latest_checks(df: DataFrame) -> DataFrame:
        """Return the latest check per series. A hash join drops older rows first so that they are never sorted."""
        latest = df.groupBy(*SERIES_KEY).agg(
            *aliased_columns(checked_at="max(checked_at)", best_price="min(best_price)")
        )
        return aggregate_by_check(
            skew_join(
                df.drop("best_price"),
                latest.hint("shuffle_hash"),
                [*SERIES_KEY, "checked_at"],
            )
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        check_columns = aliased_columns(
            checked_at="timestamp_utc", offers=f"if({IS_OFFER}, 1L, 0L)"
        )
        checks = batch_df.select(
            "*",
            *check_columns,
            *aliased_columns(best_price=f"if({IS_OFFER}, price, NULL)"),
        )
        txn.upsert(
            CURRENT_FARES,
            get_latest_checks(
                _union_with_stored(txn, CURRENT_FARES, get_latest_checks(checks))
            ),
        )

    return start_stream(
        "current_fares",
        log.select(*CHECK_KEY, "row_seq", "airline", "price"),
        store,
        process_batch,
        every,
    )


def start_sellouts(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of sold-out series.

    A late-arriving price can fall between two empty checks, so a separate table stores each series'
    last price and the empty checks after it.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        checks = summarise_checks(batch_df).select(
            *CHECK_KEY,
            "price",
            *aliased_columns(notes="if(no_results, 'no_results', NULL)"),
        )
        checks = materialize(checks, "checks")
        txn.upsert(
            SALE_EVIDENCE, _build_signal_inputs(checks), condense=_build_signal_inputs
        )
        sold_out = find_sold_out_series(txn.lookup(SALE_EVIDENCE, checks, SERIES_KEY))
        # Series that are on sale get a tombstone (null non-key columns), which deletes them from the table.
        txn.upsert(
            SELLOUTS,
            checks.select(*SERIES_KEY).distinct().join(sold_out, SERIES_KEY, "left"),
        )

    return start_stream(
        "sellouts",
        log.select(*CHECK_KEY, "price", "notes"),
        store,
        process_batch,
        every,
    )


def _build_signal_inputs(checks: DataFrame) -> DataFrame:
    last_priced = sale_periods(checks)
    empty_checks = skew_join(
        no_results(checks).select(*CHECK_KEY, "notes").distinct(),
        last_priced,
        SERIES_KEY,
        "left",
    )
    trailing_empty = empty_checks.filter(
        "last_priced_at IS NULL OR timestamp_utc > last_priced_at"
    ).select(*CHECK_KEY, "notes")
    prices = last_priced.select(
        *SERIES_KEY,
        *aliased_columns(timestamp_utc="last_priced_at", price="last_price"),
    )
    return prices.unionByName(trailing_empty, allowMissingColumns=True)


def _union_with_stored(
    txn: Transaction, table: Table, aggregated_df: DataFrame
) -> DataFrame:
    """Union an aggregated batch with the stored rows for the same keys."""
    aggregated_df = materialize(aggregated_df, table.name)
    return aggregated_df.unionByName(txn.lookup(table, aggregated_df))
