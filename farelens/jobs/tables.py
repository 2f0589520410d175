"""Definitions of the store tables maintained by batch and streaming jobs."""

from dataclasses import replace

from farelens.operators.digest import DIGEST_SCHEMA
from farelens.schemas import (
    FLIGHT_SCHEMA_FIELDS,
    OFFER_SCHEMA_FIELDS,
    PRICE_LOG,
    ROUTE_KEY,
    SEARCH_ERRORS,
    SENT_SIGNALS,
    SERIES_KEY,
    SERIES_SCHEMA_FIELDS,
)
from farelens.sources.store import Table

_MONTH_OF_DEPARTURE = "trunc(flight_date, 'month')"


def _series_table(name: str, schema: str, present: str = "true") -> Table:
    """Define a series table partitioned by departure month. Past flights aren't searched, so old months are static."""
    return Table(
        name, schema, key=tuple(SERIES_KEY), period=_MONTH_OF_DEPARTURE, present=present
    )


def _summary_table(name: str, schema: str) -> Table:
    """Define a table of partial flight aggregates, which may hold several rows per group until compacted."""
    return Table(name, schema, period=_MONTH_OF_DEPARTURE)


def _week_start_sql(timestamp_col: str) -> str:
    return f"trunc(date_from_unix_date(int(unix_seconds({timestamp_col}) DIV 86400)), 'week')"


def _run_table(name: str, schema: str, timestamp_col: str = "timestamp_utc") -> Table:
    """Define a table that is appended to on each run and partitioned by week during compaction."""
    return Table(
        name, schema, period=_week_start_sql(timestamp_col), sorted_by=(timestamp_col,)
    )


# Rows parsed from pages also record their source search, position and mode.
LOG = Table(
    "log",
    f"{PRICE_LOG}, search_seq bigint, position int, same_day boolean",
    period="flight_date",
    sorted_by=(*ROUTE_KEY, "site", "timestamp_utc", "row_seq"),
)
ARCHIVE = replace(LOG, name="archive")
SEARCHES = _run_table("searches", "search_seq bigint, timestamp_utc timestamp")
ERRORS = _run_table("errors", SEARCH_ERRORS)
FAILURE_REPORT = _run_table(
    "failure_report",
    "timestamp_utc timestamp, position int, search_seq bigint, failures bigint, line string",
)
OUTBOX = _run_table(
    "outbox",
    f"message_id string, timestamp_utc timestamp, position bigint, kind string, {SERIES_SCHEMA_FIELDS}, "
    "airline string, price double, currency string, low double, failures bigint, message string",
)

# `file_id` is set only while the stored price comes from an imported state file.
SIGNAL_STATE = _series_table("signal_state", f"{SENT_SIGNALS}, file_id bigint")
RECENT_CHECKS = _series_table(
    "series_checks",
    f"{SERIES_SCHEMA_FIELDS}, recent array<struct<timestamp_utc timestamp, price double, checks bigint>>",
)
BEST_PRICES = _series_table(
    "best_prices", f"{SERIES_SCHEMA_FIELDS}, best_price double, first_seen timestamp"
)

DIGEST_OUTBOX = Table(
    "digest_outbox",
    f"digest_date date, section_no int, {DIGEST_SCHEMA}",
    period="digest_date",
    sorted_by=("section_no", "position"),
)
DIGEST_HISTORY = Table(
    "digest_history",
    f"digest_date date, {FLIGHT_SCHEMA_FIELDS}, price double, "
    "checks bigint, trend string, low double, floor_index bigint, checks_since_low bigint",
    period="digest_date",
)

# Streaming output and state tables.
DROP_ALERTS = _run_table(
    "drop_alerts",
    f"{OFFER_SCHEMA_FIELDS}, baseline double, drop_pct double, message string",
)
DROP_STATE = _series_table(
    "drop_state", f"{SERIES_SCHEMA_FIELDS}, known_low double, known_until timestamp"
)
BUY_SIGNALS = _run_table(
    "buy_signals",
    f"{SERIES_SCHEMA_FIELDS}, timestamp_utc timestamp, price double, previous_price double, low double, days_out int, "
    "flat boolean, tick_up boolean, urgency boolean, airline string, currency string, message string",
)
BUY_STATE = _series_table(
    "buy_state",
    f"{SENT_SIGNALS}, known_checks bigint, known_low double, "
    "known_recent array<struct<timestamp_utc timestamp, price double>>",
)
CURRENT_FARES = _series_table(
    "current_fares",
    f"{SERIES_SCHEMA_FIELDS}, checked_at timestamp, offers bigint, price double, row_seq bigint, airline string, "
    "best_price double",
)
SALE_EVIDENCE = _summary_table(
    "sale_evidence",
    f"{SERIES_SCHEMA_FIELDS}, timestamp_utc timestamp, price double, notes string",
)
SELLOUTS = _series_table(
    "sellouts",
    f"{SERIES_SCHEMA_FIELDS}, last_priced_at timestamp, last_price double, gone_since timestamp, empty_checks bigint, "
    "hours_to_departure double",
    present="gone_since IS NOT NULL",
)
RUN_HEALTH = Table(
    "run_health",
    "timestamp_utc timestamp, logged_rows bigint, offers bigint, no_results bigint, failures bigint, warn boolean",
    key=("timestamp_utc",),
    period=_week_start_sql("timestamp_utc"),
)
ROUTE_LOWS = Table(
    "route_lows",
    "origin string, destination string, window_start timestamp, offers bigint, min_price double, mean_price double",
    key=(*ROUTE_KEY, "window_start"),
    period=_week_start_sql("window_start"),
)

HORIZON_CURRENT = _summary_table("horizon_current", OFFER_SCHEMA_FIELDS)
HORIZON_FARES = _summary_table(
    "horizon_fares", f"{FLIGHT_SCHEMA_FIELDS}, price double, offers bigint"
)
HORIZON_HISTORY = _summary_table(
    "horizon_history", f"{FLIGHT_SCHEMA_FIELDS}, timestamp_utc timestamp, price double"
)

CHAT_DIGESTS = _run_table(
    "chat_digests",
    f"digest_id bigint, {DIGEST_SCHEMA}, received_at timestamp",
    "received_at",
)
CHAT_REPLIES = _run_table(
    "chat_replies",
    "update_id bigint, position int, kind string, offers bigint, cheapest_price double, reply string, "
    "digest_id bigint, received_at timestamp",
    "received_at",
)

PER_RUN_TABLES = [
    SEARCHES,
    ERRORS,
    FAILURE_REPORT,
    OUTBOX,
    DROP_ALERTS,
    BUY_SIGNALS,
    CHAT_DIGESTS,
    CHAT_REPLIES,
]
