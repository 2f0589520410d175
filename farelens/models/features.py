"""Point-in-time features as of the end of each day, with future outcomes; one row per series and day.

Features are ratios and counts that are comparable across routes and sites, so unseen ones can also be scored.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import utc_date
from farelens.functions.prices import IS_OFFER, IS_POSITIVE_OFFER
from farelens.schemas import CHECK_KEY, ROUTE_KEY, SERIES_KEY

# Prediction horizons for `next_low` and `gone`.
LOW_HORIZON_DAYS = 3
SELLOUT_HORIZON_DAYS = 2


def _clip_log_ratio(log_ratio: str) -> str:
    """Return SQL that clips a log price ratio so that outliers, such as a mistyped price, do not dominate a fit."""
    return f"greatest(-0.3D, least(0.3D, coalesce({log_ratio}, 0D)))"


FEATURES = [
    # Days to departure: one-hot indicators for the last week, then two capped linear terms.
    *(f"days_out = {days}" for days in range(1, 8)),
    "greatest(least(days_out, 14), 0) / 14",
    "greatest(least(days_out, 30), 0) / 30",
    # Closing price relative to the series' median and mean, the route mean, the day's range and the previous close.
    _clip_log_ratio("ln(price) - usual"),
    _clip_log_ratio("ln(price) - level"),
    _clip_log_ratio("ln(price) - route_level"),
    _clip_log_ratio("ln(price / low)"),
    _clip_log_ratio("ln(high / price)"),
    _clip_log_ratio("ln(price / price_before)"),
    # Mean absolute daily change, with a typical value imputed for the first day.
    "(moved_so_far + 0.04) / days_so_far",
    # More frequent checks observe lower minimums; empty checks and falling offer counts precede a sell-out.
    "ln(checks)",
    "ln(checks_so_far / days_so_far)",
    "empty_checks / checks",
    "empty_so_far / checks_so_far",
    "log1p(offers)",
    "least(coalesce(try_divide(offers, usual_offers), 0), 2)",
    "1 / days_so_far",
]


def series_days(log: DataFrame) -> DataFrame:
    """Return one row per series and day with the `inputs` features and the outcomes `next_day_low`, `next_low` and `gone`.

    `price` is the day's last quote and `offers` is the offer count of its last check. `anchor` is the baseline
    that forecasts scale from: the price, or the rolling seven-day median if the price is an outlier.
    """
    checks = log.groupBy(*CHECK_KEY).agg(
        *aliased_columns(
            quote=f"min(price) FILTER (WHERE {IS_POSITIVE_OFFER})",
            offers=f"count_if({IS_OFFER})",
        )
    )
    daily_aggs = aliased_columns(
        price="max_by(quote, timestamp_utc) FILTER (WHERE quote IS NOT NULL)",
        low="min(quote)",
        high="max(quote)",
        checks="count(*)",
        empty_checks="count_if(offers = 0)",
        offers="max_by(offers, timestamp_utc)",
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    context_cols = aliased_columns(
        days_out="datediff(flight_date, check_date)",
        week=F.sort_array(
            F.collect_list(F.log("price")).over(series_window.rangeBetween(-6, 0))
        ),
        level=F.avg(F.log("price")).over(series_window),
        price_before=F.lag("price").over(series_window),
        days_so_far=F.count("*").over(series_window),
        checks_so_far=F.sum("checks").over(series_window),
        empty_so_far=F.sum("empty_checks").over(series_window),
        usual_offers=F.avg("offers").over(series_window),
        next_day_low=F.min("low").over(series_window.rangeBetween(1, 1)),
        next_low=F.min("low").over(series_window.rangeBetween(1, LOW_HORIZON_DAYS)),
        gone=F.max_by("offers", "day_no").over(
            series_window.rangeBetween(1, SELLOUT_HORIZON_DAYS)
        )
        == 0,
    )
    daily_df = checks.groupBy(*SERIES_KEY, utc_date().alias("check_date")).agg(
        *daily_aggs
    )
    daily_df = daily_df.withColumn("day_no", F.unix_date("check_date")).select(
        "*", *context_cols
    )
    price_stat_cols = aliased_columns(
        usual="(get(week, int((size(week) - 1) / 2)) + get(week, int(size(week) / 2))) / 2",
        moved_so_far=F.sum(
            F.abs(F.expr(_clip_log_ratio("ln(price / price_before)")))
        ).over(series_window),
    )
    # Window partitions are bounded: a route has at most one row per site and flight date on any day.
    route_level = F.avg(F.log("price")).over(
        Window.partitionBy(*ROUTE_KEY, "check_date")
    )
    daily_df = daily_df.select("*", *price_stat_cols).withColumn(
        "route_level", route_level
    )
    derived_cols = aliased_columns(
        anchor="if(abs(ln(price) - usual) > 1, exp(usual), price)",
        inputs=f"array({', '.join(f'double({feature})' for feature in FEATURES)})",
    )
    return daily_df.select(
        *SERIES_KEY,
        "check_date",
        "price",
        "low",
        "offers",
        *derived_cols,
        "next_day_low",
        "next_low",
        "gone",
    )


def with_feature_vector(daily_df: DataFrame) -> DataFrame:
    """Add the `features` vector column required by MLlib."""
    return daily_df.withColumn("features", array_to_vector("inputs"))
