"""Build the outgoing messages for collector runs, in send order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import days_to_departure
from farelens.functions.messages import format_health_warning
from farelens.operators.checks import check_prices, offers
from farelens.operators.drops import with_drop_messages, detect_drops_in_checks
from farelens.operators.health import run_health
from farelens.operators.ordering import ROW_NUMBER, Ordering
from farelens.operators.signals import (
    with_signal_messages,
    priced_checks,
    with_buy_rules,
    with_history,
    deduplicate_signals,
)
from farelens.rules import ALERT_RULES, AlertRules
from farelens.schemas import CHECK_KEY, OFFER_COLUMNS, SERIES_KEY
from farelens.sources.scratch import materialize

MESSAGE_COLUMNS = [
    "timestamp_utc",
    "position",
    "kind",
    *SERIES_KEY,
    "airline",
    "price",
    "currency",
    "low",
    "failures",
    "message",
]


def build_full_history(log: DataFrame) -> DataFrame:
    """Return the lowest price of each check, with a `checks` count of 1 per row."""
    return check_prices(log).withColumn("checks", F.lit(1).cast("bigint"))


def compact_history(
    history: DataFrame, ordering: Ordering, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Keep each series' latest checks and aggregate the rest into one row, which is enough to evaluate later runs."""
    ranked = ordering.reversed().scan(history, age=ROW_NUMBER)
    aggregates = aliased_columns(
        timestamp_utc="max(timestamp_utc)", price="min(price)", checks="sum(checks)"
    )
    return (
        ranked.groupBy(
            *SERIES_KEY, *aliased_columns(slot=f"least(age, {rules.min_checks})")
        )
        .agg(*aggregates)
        .drop("slot")
    )


def build_history_since(
    log: DataFrame, first_run: datetime, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Return every check from `first_run` onwards, with earlier checks compacted to a few rows per series."""
    run_timestamp = F.col("timestamp_utc")
    earlier = build_full_history(
        log.filter((run_timestamp < first_run) | run_timestamp.isNull())
    )
    later = build_full_history(log.filter(run_timestamp >= first_run))
    return compact_history(earlier, Ordering.by_run(log), rules).unionByName(later)


def build_run_messages(
    history: DataFrame,
    ordering: Ordering,
    new_rows: DataFrame,
    errors: DataFrame,
    signal_state: DataFrame,
    rules: AlertRules = ALERT_RULES,
) -> DataFrame:
    """Build each new run's drop alerts, buy signals and health warning, in that order.

    `new_rows` holds the new runs' rows with their `same_day` mode, and `errors` their failed searches.
    `history` holds their checks and earlier ones, full or compacted, and `signal_state` is the state before
    these runs. Rules only look back in time, so evaluating all runs in one pass gives the same result as
    processing them sequentially.
    """
    history = ordering.join(
        history, offers(new_rows).select(*SERIES_KEY).distinct(), "left_semi"
    )
    new_checks = with_history(history, ordering, rules, "checks").join(
        priced_checks(new_rows).drop("price"), CHECK_KEY
    )
    evaluated_checks = materialize(
        with_buy_rules(new_checks, days_to_departure(), rules), "judged-checks"
    )

    factor = F.when(F.col("same_day"), rules.same_day_drop_factor).otherwise(
        rules.drop_factor
    )
    max_threshold = f"greatest(baseline * {rules.drop_factor}D, baseline * {rules.same_day_drop_factor}D)"
    drop_candidates = evaluated_checks.filter(f"price <= {max_threshold}").select(
        *CHECK_KEY, "offers", "baseline"
    )
    alerts = detect_drops_in_checks(
        offers(new_rows).select(*OFFER_COLUMNS, "same_day", factor.alias("factor")),
        drop_candidates,
    )
    drop_messages = with_drop_messages(alerts, F.col("same_day")).select(
        "*", *aliased_columns(low="baseline", kind="'drop'", turn="1")
    )

    signals = deduplicate_signals(evaluated_checks, ordering, signal_state)
    buy_messages = with_signal_messages(
        signals, "first_offer.row_seq", rules=rules
    ).select("*", *aliased_columns(kind="'buy'", turn="2"))

    unhealthy_runs = (
        run_health(new_rows, errors).filter("warn").select("timestamp_utc", "failures")
    )
    warnings = unhealthy_runs.select(
        "*",
        *aliased_columns(message=format_health_warning(), kind="'health'", turn="3"),
    )

    messages = drop_messages.unionByName(
        buy_messages, allowMissingColumns=True
    ).unionByName(warnings, allowMissingColumns=True)
    send_order = Ordering.measured(new_rows, ["timestamp_utc"], ["turn", "row_seq"])
    return send_order.scan(messages, position=ROW_NUMBER).select(*MESSAGE_COLUMNS)


def get_latest_signal_state(messages: DataFrame) -> DataFrame:
    """Return the latest buy message's price and the buy message count (`fired`) for each series that has any."""
    aggregates = aliased_columns(
        last_sent_price="max_by(price, timestamp_utc)", fired="count(*)"
    )
    return messages.filter("kind = 'buy'").groupBy(*SERIES_KEY).agg(*aggregates)
