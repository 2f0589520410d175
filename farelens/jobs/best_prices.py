"""Maintain a table of the all-time lowest price per series."""

from pyspark.sql import DataFrame

from farelens.functions.columns import aliased_columns
from farelens.jobs.tables import BEST_PRICES
from farelens.operators.checks import best_prices
from farelens.schemas import CHECK_KEY, SERIES_KEY
from farelens.sources.store import Store


def merge_best_prices(store: Store, log: DataFrame) -> DataFrame:
    """Merge log rows into the table and return the full table with each series' `previous_best` and `outcome`.

    The stored best price is included in the minimum as another offer, so out-of-order and duplicate rows are safe.
    """
    with store.update() as txn:
        previous = txn.read(BEST_PRICES).select(
            *SERIES_KEY, *aliased_columns(previous_best="best_price")
        )
        periods = BEST_PRICES.periods_of(log)
        offer_cols = aliased_columns(timestamp_utc="first_seen", price="best_price")
        existing = txn.read(BEST_PRICES, periods).select(*SERIES_KEY, *offer_cols)
        txn.replace(
            BEST_PRICES,
            best_prices(log.select(*CHECK_KEY, "price").unionByName(existing)),
            periods,
        )
    outcome = """CASE
        WHEN previous_best IS NULL THEN 'inserted'
        WHEN best_price < previous_best THEN 'lowered'
        ELSE 'kept'
    END"""
    return (
        txn.read(BEST_PRICES)
        .join(previous, SERIES_KEY, "left")
        .select("*", *aliased_columns(outcome=outcome))
    )
