"""Date and time expressions. All calculations use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.columns import column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = (
    rf"\A({_DATE})[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_FULL_TIMESTAMP = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_BASIC_TIMESTAMP = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)"

# The arithmetic Persian calendar has 8 leap years in every 33-year cycle.
_YEARS_PER_CYCLE = 33
_DAYS_PER_CYCLE = 33 * 365 + 8
_UNIX_EPOCH_PERSIAN_DAY = 492_268


def utc_date(timestamp: Column | str = "timestamp_utc") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column(timestamp)) / 86_400).cast("int")
    )


def midnight_micros(date_col: Column | str) -> Column:
    """Return 00:00 UTC on the given date, in microseconds since the Unix epoch."""
    return F.unix_date(column(date_col)).cast("bigint") * MICROS_PER_DAY


def days_to_departure(timestamp: Column | str = "timestamp_utc") -> Column:
    """Return the number of days from the timestamp's UTC date to `flight_date`."""
    return F.datediff("flight_date", utc_date(timestamp))


def hours_to_departure(timestamp: Column | str = "timestamp_utc") -> Column:
    """Return the hours until 00:00 UTC on `flight_date`; negative on the day of departure."""
    return (
        midnight_micros("flight_date") - F.unix_micros(column(timestamp))
    ) / MICROS_PER_HOUR


def weekday_name(date_col: Column | str = "flight_date") -> Column:
    """Return the full English weekday name, such as Monday."""
    return F.date_format(column(date_col), "EEEE")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if invalid."""
    return F.regexp_extract(column(text), rf"\A{_DATE}\z", 0).try_cast("date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an extended or basic ISO-8601 timestamp, returning null if invalid. The offset defaults to UTC."""
    text = column(text)
    delimited = F.regexp_replace(
        F.regexp_replace(text, _BASIC_TIMESTAMP, "$1-$2-$3T$4:$5"),
        r"\A.{16}(?=\d)",
        "$0:",
    )
    extended = F.when(text.rlike(_BASIC_TIMESTAMP), delimited).otherwise(text)
    date_part, hour_minute, seconds, offset = (
        F.regexp_extract(extended, _TIMESTAMP, group) for group in (1, 2, 3, 4)
    )
    seconds = F.when(seconds == "", ":00").otherwise(F.translate(seconds, ",", "."))
    offset = F.when(offset == "", "Z").otherwise(offset)
    normalized = F.concat(date_part, F.lit("T"), hour_minute, seconds, offset)
    return (
        F.when(text.rlike(_FULL_TIMESTAMP), text)
        .when(date_part != "", normalized)
        .try_cast("timestamp")
    )


def jalali_date(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM-DD in the Persian solar calendar (six 31-day months, then 30-day months)."""
    elapsed_days = (
        F.unix_date(column(date_col)).cast("bigint") + _UNIX_EPOCH_PERSIAN_DAY
    )
    year = F.floor((elapsed_days * _YEARS_PER_CYCLE + 3) / _DAYS_PER_CYCLE) + 1
    day_of_year = (
        elapsed_days - (year - 1) * 365 - F.floor((year * 8 + 21) / _YEARS_PER_CYCLE)
    )
    elapsed_months = F.greatest(
        F.floor(day_of_year / 31), F.floor((day_of_year - 6) / 30)
    )
    day_of_month = (
        day_of_year - elapsed_months * 30 - F.least(elapsed_months, F.lit(6)) + 1
    )
    return F.format_string("%04d-%02d-%02d", year, elapsed_months + 1, day_of_month)
