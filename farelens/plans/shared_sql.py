"""DuckDB expressions and common table expressions shared by the `*_sql` modules."""

from farelens.plans import defaults

SERIES = "site, origin, destination, flight_date"
FLIGHT = "origin, destination, flight_date"
CHECK = f"{SERIES}, timestamp_utc"

TODAY = f"DATE '{defaults.TODAY}'"
NOW = f"TIMESTAMPTZ '{defaults.NOW}'"
IN_HORIZON = f"flight_date BETWEEN {TODAY} AND {TODAY} + 20"
WHITE_SPACE = r"[\s\x0b\x{85}\pZ]"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def utc_day(timestamp_expr: str = "timestamp_utc") -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def lead_hours(timestamp_expr: str = "timestamp_utc") -> str:
    return f"(epoch_us(flight_date::TIMESTAMP) - epoch_us({timestamp_expr})) / 3.6e9"


def strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


OFFERS = "offers AS (SELECT * FROM price_log WHERE isfinite(price))"

QUOTES = f"""quotes AS (
    SELECT {CHECK}, min(price) AS price FROM price_log WHERE isfinite(price) AND price > 0 GROUP BY ALL
)"""

DAILY_LOWS = f"""daily_lows AS (
    SELECT {SERIES}, {utc_day()} AS check_date, min(price) AS low
    FROM price_log WHERE isfinite(price) AND price > 0 GROUP BY ALL
)"""

ALL_CHECKS = f"""all_checks AS (
    SELECT {CHECK}, min(price) FILTER (isfinite(price)) AS price,
           count(*) FILTER (notes = 'no_results') > 0 AS no_results,
           count(*) FILTER (starts_with(notes, 'mismatch:')) > 0 AS mismatch
    FROM price_log GROUP BY ALL
)"""

COMMANDS = f"""commands AS (
    SELECT DISTINCT update_id, received_at, {strip_whitespace_sql("body ->> '$.message.text'")} AS command
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM chat_updates)
    WHERE (body ->> '$.message.chat.id') = '{defaults.CHAT_ID}'
)"""
