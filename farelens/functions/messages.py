"""HTML message templates for alerts, digests and chat replies. Scraped text is always escaped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.columns import column
from farelens.functions.text import escape_html

HELP_REPLY = "Send /check for the current fare digest, or /help for this list."
WAIT_REPLY = "Looking up the latest fares."
ERROR_REPLY = "The fare digest could not be built: "


def format_money(amount: Column | str) -> Column:
    """Format an amount with thousands separators and no decimals."""
    return F.format_number(column(amount), 0)


def format_drop_alert(same_day: Column) -> Column:
    """Format a drop alert row as a message."""
    title = F.when(same_day, "Same-day fare drop").otherwise("Fare drop")
    drop_text = F.format_string(
        "That is %s%% under the earlier low of %s.",
        F.format_number("drop_pct", 0),
        format_money("baseline"),
    )
    return F.concat_ws(
        "\n",
        _format_headline(title),
        _format_fare(),
        F.when(F.col("drop_pct").isNotNull(), drop_text),
    )


def format_buy_signal(flat_checks: int) -> Column:
    """Format a buy signal row as a message, listing every reason that applies."""
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("flat"), f"flat over the last {flat_checks} checks"),
        F.when(
            F.col("tick_up"),
            F.format_string("ticked up from %s", format_money("previous_price")),
        ),
        F.when(
            F.col("urgency"),
            F.format_string("close to its low with %d day(s) left", "days_out"),
        ),
    )
    advice = F.format_string(
        "Why: %s.\nLowest so far: %s. The fare may still fall.",
        reasons,
        format_money("low"),
    )
    return F.concat_ws(
        "\n", _format_headline(F.lit("Worth buying")), _format_fare(), advice
    )


def format_health_warning() -> Column:
    """Format the warning for a run that had failures and collected no prices."""
    template = "<b>No prices collected</b>\n%d search(es) failed in this run. The sites may be blocking us."
    return F.format_string(template, "failures")


def format_digest_line(
    near_days: int, horizon_days: int, brief: bool = False
) -> Column:
    """Format a digest row according to its `section`. `brief` omits the price floor caveat."""
    trend_template = "Trend: %s. The low of %s has stood for %d check(s)" + (
        "." if brief else " and may be the floor."
    )
    trend = F.when(
        F.col("low").isNull(),
        F.format_string("Only %d check(s), too few for a trend.", "n"),
    )
    trend = trend.otherwise(
        F.format_string(
            trend_template, "trend", format_money("low"), "checks_since_low"
        )
    )
    section_messages = {
        "no_flights": F.lit(
            f"<b>Fare digest</b>: no fares for the next {horizon_days} days."
        ),
        "count": F.format_string(
            "<b>Fare digest</b> from %s offer(s)", format_money("n")
        ),
        "next_days": F.format_string(f"Within {near_days} days: %s", _format_fare()),
        "cheapest_now": F.format_string("Cheapest of all: %s", _format_fare()),
        "by_route": F.format_string("%s. %s", _format_fare(), trend),
        "medians": F.format_string(
            "Median fare %s: %s", _format_route(), format_money("price")
        ),
        "weekdays": F.format_string(
            "Mean fare on a %s: %s", "weekday", format_money("price")
        ),
        "too_few_dates": F.format_string(
            "Only %d flight date(s), too few to compare weekdays.", "n"
        ),
    }
    line = F.when(
        F.col("section") == "no_prices",
        "<b>Fare digest</b>: no prices have been logged yet.",
    )
    for section, message in section_messages.items():
        line = line.when(F.col("section") == section, message)
    return line


def _format_headline(title: Column) -> Column:
    return F.format_string("<b>%s</b> on %s", title, escape_html("site"))


def _format_route() -> Column:
    return escape_html("concat(origin, ' → ', destination)")


def _format_fare() -> Column:
    amount = F.concat_ws(" ", format_money("price"), escape_html("currency"))
    fare = F.format_string(
        "%s on %s for <b>%s</b>", _format_route(), column("string(flight_date)"), amount
    )
    return F.concat_ws(" with ", fare, escape_html("nullif(airline, '')"))
