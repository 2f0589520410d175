"""Price trend and floor per flight (route and date), aggregated across all sites."""

from pyspark.sql import DataFrame

from farelens.functions.columns import aliased_columns
from farelens.operators.checks import check_prices
from farelens.operators.ordering import ROW_NUMBER, Lag, Ordering, RunningAggregate
from farelens.rules import DIGEST_RULES, DigestRules
from farelens.schemas import FLIGHT_KEY

TREND_COLUMNS = ["checks", "trend", "low", "floor_index", "checks_since_low"]


def with_flight_history(
    checks: DataFrame, ordering: Ordering, rules: DigestRules = DIGEST_RULES
) -> DataFrame:
    """Add the running count `checks`, running minimum `low` and trend `direction` to each flight's lowest price per run."""
    window_size = rules.trend_checks
    price_lags = {
        f"back{offset}": Lag("price", offset)
        for offset in range(2 * window_size - 1, 0, -1)
    }
    history = ordering.scan(
        checks, checks=ROW_NUMBER, low=RunningAggregate("min", "price"), **price_lags
    )
    price_cols = [*price_lags, "price"]
    previous_avg_sql, recent_avg_sql = (
        f"({' + '.join(cols)}) / {window_size}"
        for cols in (price_cols[:window_size], price_cols[window_size:])
    )
    direction_sql = f"""CASE
        WHEN checks < {2 * window_size} THEN NULL
        WHEN {recent_avg_sql} < {previous_avg_sql} * {rules.falling_factor}D THEN -1
        WHEN {recent_avg_sql} > {previous_avg_sql} * {rules.rising_factor}D THEN 1
        ELSE 0
    END"""
    return history.select(
        *FLIGHT_KEY,
        "timestamp_utc",
        "price",
        "checks",
        "low",
        *aliased_columns(direction=direction_sql),
    )


def get_closing_state(history: DataFrame, *period_cols: str) -> DataFrame:
    """Return each flight's final state, per period if `period_cols` are given.

    `low_check` is the number of the last check in the period that matched or set the running minimum.
    """
    closing_aggs = aliased_columns(
        last_price="max_by(price, checks)",
        checks="max(checks)",
        direction="max_by(direction, checks)",
        low="min(low)",
        low_check="max(checks) FILTER (WHERE price = low)",
    )
    return history.groupBy(*FLIGHT_KEY, *period_cols).agg(*closing_aggs)


def with_trend_labels(states: DataFrame) -> DataFrame:
    """Add the `trend` label and price floor columns. The floor is null if the history is too short for a trend."""
    passthrough_cols = [
        name for name in states.columns if name not in ("direction", "low", "low_check")
    ]
    derived_cols = aliased_columns(
        trend="CASE direction WHEN -1 THEN 'down' WHEN 0 THEN 'flat' WHEN 1 THEN 'up' ELSE 'insufficient' END",
        low="if(direction IS NULL, NULL, low)",
        floor_index="if(direction IS NULL, NULL, low_check - 1)",
        checks_since_low="if(direction IS NULL, NULL, checks - low_check)",
    )
    return states.select(*passthrough_cols, *derived_cols)


def compute_trend_and_floor(
    log: DataFrame,
    rules: DigestRules = DIGEST_RULES,
    flights: DataFrame | None = None,
    ordering: Ordering | None = None,
) -> DataFrame:
    """Compute the trend and price floor for each flight in the log, optionally restricted to `flights`."""
    ordering = ordering or Ordering.by_run(log, FLIGHT_KEY)
    checks = check_prices(log, FLIGHT_KEY)
    if flights is not None:
        checks = ordering.join(checks, flights.select(*FLIGHT_KEY), "left_semi")
    return with_trend_labels(
        get_closing_state(with_flight_history(checks, ordering, rules))
    )
