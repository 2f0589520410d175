"""Buy signals for fares that are flat, have ticked up from their low, or are near their low just before departure."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import days_to_departure
from farelens.functions.messages import format_buy_signal
from farelens.operators.checks import check_prices, offers
from farelens.operators.ordering import (
    PrecedingAggregate,
    Lag,
    Ordering,
    RunningAggregate,
)
from farelens.operators.portions import repartition_by_keys
from farelens.rules import ALERT_RULES, AlertRules
from farelens.schemas import CHECK_KEY, OFFER_COLUMNS, SERIES_KEY

REASONS = ["flat", "tick_up", "urgency"]
ANY_REASON = f"({' OR '.join(REASONS)})"
SIGNAL_COLUMNS = [
    *CHECK_KEY,
    "price",
    "previous_price",
    "low",
    "days_out",
    *REASONS,
    "airline",
    "currency",
]


def priced_checks(log: DataFrame) -> DataFrame:
    """Aggregate offers into one row per priced check.

    A zero price counts in a series' history but is never a reason to buy, so only checks with a non-zero price are
    `buyable`. The first non-zero offer on the page, `first_offer`, supplies a signal's airline and currency.
    """
    check_aggs = aliased_columns(
        price="min(price)",
        quote="min(price) FILTER (WHERE price > 0)",
        offers="count(*)",
        first_row_seq="min(row_seq)",
        buyable="bool_or(price != 0)",
        first_offer="min(struct(row_seq, airline, currency)) FILTER (WHERE price != 0)",
        cheapest_airline="min(struct(price, row_seq, airline)).airline",
    )
    return (
        repartition_by_keys(offers(log).select(*OFFER_COLUMNS))
        .groupBy(*CHECK_KEY)
        .agg(*check_aggs)
    )


def get_affected_series(log: DataFrame) -> DataFrame:
    """Return the distinct keys of the series that have an offer with a non-zero price."""
    return offers(log).filter("price != 0").select(*SERIES_KEY).distinct()


def with_history(
    checks: DataFrame, ordering: Ordering, rules: AlertRules, weight: str = "1"
) -> DataFrame:
    """Add `check_no`, the lowest preceding price `baseline`, and the lagged prices `back1`, `back2`, etc.

    `weight` is a SQL expression for the number of checks each row represents.
    """
    price_lags = {
        f"back{offset}": Lag("price", offset) for offset in range(1, rules.min_checks)
    }
    return ordering.scan(
        checks,
        check_no=RunningAggregate("sum", weight),
        baseline=PrecedingAggregate("min", "price"),
        **price_lags,
    )


def with_buy_rules(
    history: DataFrame, days_out: Column, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Add the rolling features and the three buy rule flags to the output of `with_history`."""
    recent_price_cols = [
        *(f"back{offset}" for offset in range(rules.min_checks - 1, 0, -1)),
        "price",
    ]
    price_sum_sql = " + ".join(
        f"coalesce({price_col}, 0)" for price_col in recent_price_cols
    )
    feature_cols = aliased_columns(
        previous_price="back1",
        low="least(baseline, price)",
        min6=f"least({', '.join(recent_price_cols)})",
        max6=f"greatest({', '.join(recent_price_cols)})",
        mean6=f"({price_sum_sql}) / least(check_no, {rules.min_checks})",
        days_out=days_out,
    )
    has_min_checks = f"check_no >= {rules.min_checks}"
    rule_flags = aliased_columns(
        flat=f"{has_min_checks} AND coalesce(try_divide(max6 - min6, mean6) < {rules.flat_spread}D, false)",
        tick_up=f"""{has_min_checks} AND price > previous_price * {rules.tick_up_factor}D
                    AND previous_price <= low * {rules.tick_up_near_low}D""",
        urgency=f"{has_min_checks} AND days_out <= {rules.urgency_days} AND price <= low * {rules.urgency_near_low}D",
    )
    return (
        history.select("*", *feature_cols)
        .select("*", *rule_flags)
        .drop(*recent_price_cols[:-1])
    )


def deduplicate_signals(
    evaluated_checks: DataFrame,
    ordering: Ordering,
    sent_signals: DataFrame | None = None,
) -> DataFrame:
    """Return the buyable checks that match a rule at a price other than the last signalled, here or in `sent_signals`.

    A suppressed candidate has the same price as the last signal, so comparing each candidate with the previous
    one is sufficient.
    """
    candidates = ordering.scan(
        evaluated_checks.filter(f"buyable AND {ANY_REASON}"),
        last_candidate=Lag("price"),
    )
    if sent_signals is None:
        return candidates.filter("price IS DISTINCT FROM last_candidate").select(
            *evaluated_checks.columns
        )
    with_last_sent = ordering.join(
        candidates, sent_signals.select(*SERIES_KEY, "last_sent_price"), "left"
    )
    return with_last_sent.filter(
        "price IS DISTINCT FROM coalesce(last_candidate, last_sent_price)"
    ).select(*evaluated_checks.columns)


def with_signal_messages(
    signals: DataFrame, *extra_cols: str, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Select the signal columns, any `extra_cols` and the formatted `message`."""
    with_offer_details = signals.select(
        "*", "first_offer.airline", "first_offer.currency"
    )
    return with_offer_details.select(
        *SIGNAL_COLUMNS,
        *extra_cols,
        format_buy_signal(rules.min_checks).alias("message"),
    )


def compute_series_features(
    log: DataFrame, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Compute the features and rule flags for every priced check, before signal deduplication."""
    evaluated_checks = _evaluate_buy_rules(
        check_prices(log), Ordering.by_run(log), rules
    )
    feature_cols = [
        "check_no",
        "price",
        "previous_price",
        "low",
        "min6",
        "max6",
        "mean6",
        "days_out",
    ]
    return evaluated_checks.select(*CHECK_KEY, *feature_cols, *REASONS)


def buy_signals(log: DataFrame, rules: AlertRules = ALERT_RULES) -> DataFrame:
    """Generate buy signals by replaying the log from an empty signal state."""
    signals = Ordering.by_run(log).apply(
        priced_checks(log), partial(_generate_signals, rules=rules)
    )
    return with_signal_messages(signals, "cheapest_airline", rules=rules)


def find_unsent_signals(
    log: DataFrame,
    sent_signals: DataFrame,
    since: datetime,
    today: date,
    rules: AlertRules = ALERT_RULES,
) -> DataFrame:
    """Return unsent signals that are active today for series priced since `since`, to catch up after an outage."""
    affected_series = get_affected_series(log.filter(F.col("timestamp_utc") >= since))
    ordering = Ordering.by_run(log)
    # The lower bound on flight date lets the scan skip flights that departed long ago.
    pruned_log = log.filter(
        F.col("flight_date") >= affected_series.agg(F.min("flight_date")).scalar()
    )
    history = with_history(
        ordering.join(check_prices(pruned_log), affected_series, "left_semi"),
        ordering,
        rules,
    )
    latest_aggs = {
        name: f"max_by({name}, check_no)"
        for name in history.columns
        if name not in CHECK_KEY
    }
    latest_checks = history.groupBy(*SERIES_KEY).agg(*aliased_columns(**latest_aggs))
    active_signals = with_buy_rules(
        latest_checks, F.datediff("flight_date", F.lit(today)), rules
    ).filter(ANY_REASON)
    unsent = active_signals.join(sent_signals, SERIES_KEY, "left").filter(
        "price IS DISTINCT FROM last_sent_price"
    )
    return unsent.select(
        *SERIES_KEY, "price", "previous_price", "low", *REASONS, "last_sent_price"
    )


def backtest_buy_rules(
    log: DataFrame, today: date, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Backtest each rule on departed flights. `regrets` counts signals where a later quote met the drop threshold."""

    def generate_signals_with_lookahead(
        checks: DataFrame, ordering: Ordering
    ) -> DataFrame:
        final_quote = PrecedingAggregate(
            "max", "if(quote IS NULL, NULL, struct(timestamp_utc, quote))"
        )
        with_lookahead = ordering.reversed().scan(
            checks,
            later_best=PrecedingAggregate("min", "quote"),
            later_last=final_quote,
        )
        return _generate_signals(with_lookahead, ordering, rules)

    departed_log = log.filter(F.col("flight_date") < today)
    history = priced_checks(departed_log).select(
        *CHECK_KEY, "price", "quote", "buyable"
    )
    signals = (
        Ordering.by_run(departed_log)
        .apply(history, generate_signals_with_lookahead)
        .filter("price > 0")
    )
    signals_by_reason = signals.unpivot(
        ["price", "later_best", "later_last"], REASONS, "reason", "holds"
    ).filter("holds")
    all_reasons = log.sparkSession.range(1).select(
        F.explode(F.lit(REASONS)).alias("reason")
    )
    metric_aggs = aliased_columns(
        signals="count(price)",
        judged="count(later_best)",
        regrets=f"count_if(later_best <= price * {rules.drop_factor}D)",
        mean_vs_best="avg(price / later_best)",
        mean_vs_last="avg(price / later_last.quote)",
    )
    return (
        signals_by_reason.unionByName(all_reasons, allowMissingColumns=True)
        .groupBy("reason")
        .agg(*metric_aggs)
    )


def _generate_signals(
    checks: DataFrame, ordering: Ordering, rules: AlertRules
) -> DataFrame:
    return deduplicate_signals(_evaluate_buy_rules(checks, ordering, rules), ordering)


def _evaluate_buy_rules(
    checks: DataFrame, ordering: Ordering, rules: AlertRules
) -> DataFrame:
    return with_buy_rules(
        with_history(checks, ordering, rules), days_to_departure(), rules
    )
