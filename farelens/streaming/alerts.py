"""Price-drop alerts and buy signals for a stream of log rows.

Each series has one small row in a state table. A micro-batch is aggregated into checks, joined to that state
and evaluated by the batch operators, so the rules are defined once and skewed series are spread across tasks
as they are in batch jobs. Only the state of the affected series is upserted.

A check must not span micro-batches. Within a batch, arrival order is determined by each check's first offer. A
check is *late* if a newer one in its series arrived first: it is added to the history but triggers no alert.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import days_to_departure
from farelens.jobs.tables import BUY_SIGNALS, BUY_STATE, DROP_ALERTS, DROP_STATE
from farelens.operators.checks import offers
from farelens.operators.drops import IS_DROP, with_drop_messages, detect_drops_in_checks
from farelens.operators.ordering import ROW_NUMBER, PrecedingAggregate, Ordering
from farelens.operators.signals import (
    ANY_REASON,
    with_signal_messages,
    priced_checks,
    with_buy_rules,
    deduplicate_signals,
)
from farelens.rules import ALERT_RULES, AlertRules
from farelens.schemas import CHECK_KEY, OFFER_COLUMNS, SERIES_KEY
from farelens.sources.scratch import materialize
from farelens.sources.store import Store, Transaction
from farelens.streaming.runner import start_stream, require_complete_checks

_ENTRY_EXPR = "struct(timestamp_utc, price)"


def start_drop_alerts(
    log: DataFrame,
    store: Store,
    rules: AlertRules = ALERT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append price-drop alerts as checks arrive. The state holds each series' lowest price and latest timestamp."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        check_aggs = aliased_columns(
            price="min(price)", offers="count(*)", first_row_seq="min(row_seq)"
        )
        checks = materialize(batch_df.groupBy(*CHECK_KEY).agg(*check_aggs), "checks")
        state_df = txn.lookup(DROP_STATE, checks)
        candidates_df = materialize(
            _get_drop_candidates(checks, state_df, rules), "falling-checks"
        )
        txn.append(
            DROP_ALERTS,
            with_drop_messages(
                detect_drops_in_checks(batch_df, candidates_df), F.lit(False)
            ),
        )

        batch_state_df = checks.select(
            *SERIES_KEY,
            *aliased_columns(known_low="price", known_until="timestamp_utc"),
        )
        state_aggs = aliased_columns(
            known_low="min(known_low)", known_until="max(known_until)"
        )
        txn.upsert(
            DROP_STATE,
            batch_state_df.unionByName(state_df).groupBy(*SERIES_KEY).agg(*state_aggs),
        )

    return start_stream(
        "drop_alerts",
        offers(require_complete_checks(log)).select(*OFFER_COLUMNS),
        store,
        process_batch,
        every,
    )


def start_buy_signals(
    log: DataFrame,
    store: Store,
    rules: AlertRules = ALERT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append buy signals as checks arrive.

    The state holds each series' check count, lowest price, most recent checks and last signalled price.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        checks = materialize(
            priced_checks(batch_df).drop("quote", "offers", "cheapest_airline"),
            "checks",
        )
        state_df = txn.lookup(BUY_STATE, checks)
        arrival = _arrival_order(checks)
        evaluated_df = arrival.apply(
            checks, partial(_evaluate_buy_rules, known=state_df, rules=rules)
        )
        evaluated_df = materialize(evaluated_df, "judged-checks")
        signals_df = deduplicate_signals(
            evaluated_df.drop("last_sent_price"), arrival, state_df
        )
        txn.append(BUY_SIGNALS, with_signal_messages(signals_df, rules=rules))

        last_candidate_price = (
            f"max_by(price, check_no) FILTER (WHERE buyable AND {ANY_REASON})"
        )
        state_aggs = aliased_columns(
            last_sent_price=f"coalesce({last_candidate_price}, max(last_sent_price))",
            known_checks="max(check_no)",
            known_low="min(low)",
            known_recent=_latest_entries_expr(
                f"max_by(array_append(recent, {_ENTRY_EXPR}), check_no)", rules
            ),
        )
        txn.upsert(BUY_STATE, evaluated_df.groupBy(*SERIES_KEY).agg(*state_aggs))

    return start_stream(
        "buy_signals",
        offers(require_complete_checks(log)).select(*OFFER_COLUMNS),
        store,
        process_batch,
        every,
    )


def _arrival_order(checks: DataFrame) -> Ordering:
    return Ordering.by_run(checks).ordered_by("first_row_seq")


def _get_drop_candidates(
    checks: DataFrame, known: DataFrame, rules: AlertRules
) -> DataFrame:
    """Return the batch's on-time checks that have an offer cheap enough to trigger an alert."""
    arrival = _arrival_order(checks)
    checks = arrival.scan(
        checks,
        low=PrecedingAggregate("min", "price"),
        until=PrecedingAggregate("max", "timestamp_utc"),
    )
    on_time_df = arrival.join(checks, known, "left").filter(
        "timestamp_utc > greatest(until, known_until)"
    )
    threshold_columns = aliased_columns(
        baseline="least(low, known_low)", factor=F.lit(rules.drop_factor)
    )
    return on_time_df.select(*CHECK_KEY, "price", "offers", *threshold_columns).filter(
        IS_DROP
    )


def _evaluate_buy_rules(
    checks: DataFrame, arrival: Ordering, known: DataFrame, rules: AlertRules
) -> DataFrame:
    """Evaluate the buy rules for each check against all checks that arrived before it.

    With late data, event-time order differs from arrival order. The latest check is a running maximum, and the
    smaller value of each comparison feeds the running maximum for the next rank, as in an insertion sort.
    """
    ranks = range(1, rules.min_checks)
    base_columns = [*CHECK_KEY, "price", "first_row_seq", "first_offer"]
    df = checks.select(
        *base_columns, "buyable", *aliased_columns(contender=_ENTRY_EXPR)
    )
    running_max = PrecedingAggregate("max", "contender")
    df = arrival.scan(
        df,
        arrived=ROW_NUMBER,
        batch_low=PrecedingAggregate("min", "price"),
        newest1=running_max,
    )
    for rank in ranks[:-1]:
        df = df.withColumn(
            "contender",
            F.expr(f"nvl2(newest{rank}, least(contender, newest{rank}), NULL)"),
        )
        df = arrival.scan(df, **{f"newest{rank + 1}": running_max})

    batch_recent_expr = f"array({', '.join(f'newest{rank}' for rank in ranks)})"
    recent_expr = _latest_entries_expr(
        f"concat(array_compact({batch_recent_expr}), coalesce(known_recent, array()))",
        rules,
    )
    history_columns = aliased_columns(
        buyable="buyable AND timestamp_utc > get(recent, 0).timestamp_utc",
        check_no="arrived + coalesce(known_checks, 0)",
        baseline="least(batch_low, known_low)",
        **{f"back{rank}": f"get(recent, {rank - 1}).price" for rank in ranks},
    )
    joined_df = arrival.join(df, known, "left").withColumn(
        "recent", F.expr(recent_expr)
    )
    return with_buy_rules(
        joined_df.select(*base_columns, "recent", "last_sent_price", *history_columns),
        days_to_departure(),
        rules,
    )


def _latest_entries_expr(entries_expr: str, rules: AlertRules) -> str:
    return f"slice(sort_array({entries_expr}, false), 1, {rules.min_checks - 1})"
