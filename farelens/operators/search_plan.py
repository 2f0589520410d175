"""Build the ordered search plan for a run and measure how well past runs covered it."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import jalali_date
from farelens.functions.prices import IS_NO_RESULTS, IS_OFFER
from farelens.functions.text import replace_each
from farelens.operators.numbering import add_global_row_numbers
from farelens.operators.ordering import get_group_limit
from farelens.schemas import CHECK_KEY, ROUTE_KEY, SERIES_KEY

_MAX_BROADCAST_SITES = 1_000


def dates_between(start_date: date, end_date: date) -> Column:
    """Return an array of dates from `start_date` to `end_date` inclusive; empty if `end_date` is earlier."""
    return (
        F.sequence(F.lit(start_date), F.lit(end_date))
        if start_date <= end_date
        else F.array().cast("array<date>")
    )


def explode_route_dates(
    routes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Explode each row of `routes` into one row per flight date."""
    return routes.withColumn(
        "flight_date", F.explode(dates_between(start_date, end_date))
    )


def cross_join_sites(df: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Cross join `df` with the sites, adding `site`, `url_template`, a zero-based `site_no` and the count `sites`.

    A small site list is broadcast to every task; a large one uses a sort-merge join on the site index.
    """
    site_count = site_rules.count()
    sites = site_rules.select("site_order", "site", "url_template")
    if site_count <= min(_MAX_BROADCAST_SITES, get_group_limit(df.sparkSession)):
        with_site_array = df.withColumn(
            "_rules", sites.agg(F.expr("sort_array(collect_list(struct(*)))")).scalar()
        )
        joined = with_site_array.select(
            "*", F.posexplode("_rules").alias("site_no", "_rule")
        ).select("*", "_rule.*")
    else:
        numbered_sites, _ = add_global_row_numbers(sites, ["site_order"], "_place")
        with_site_index = df.withColumn(
            "site_no", F.expr(f"explode(sequence(0, {site_count - 1}))")
        )
        joined = with_site_index.join(
            numbered_sites.hint("merge"), F.col("site_no") + 1 == F.col("_place")
        )
    return joined.select(
        *df.columns, F.lit(site_count).alias("sites"), "site_no", "site", "url_template"
    )


def build_search_grid(
    routes: DataFrame,
    site_rules: DataFrame,
    today: date,
    end_date: date,
    modes: tuple[bool, ...] = (False,),
) -> DataFrame:
    """Build a run's searches, numbered by route priority, flight date and site order.

    `modes` are the values of `same_day` to plan for. A same-day run searches today's flights only.
    """
    ranked_routes, _ = add_global_row_numbers(
        routes.select("priority", *ROUTE_KEY), ["priority"], "route_no"
    )
    end_date_by_mode = {False: end_date, True: today}
    mode_structs = [
        F.struct(
            *aliased_columns(
                same_day=F.lit(mode), dates=dates_between(today, end_date_by_mode[mode])
            )
        )
        for mode in modes
    ]
    # Each route explodes into hundreds of searches, so even a few routes are worth spreading across all cores.
    repartitioned_routes = ranked_routes.repartition(
        routes.sparkSession.sparkContext.defaultParallelism, "route_no"
    )
    flights = repartitioned_routes.select("*", F.inline(F.array(*mode_structs))).select(
        *ranked_routes.columns,
        "same_day",
        F.size("dates").alias("date_count"),
        F.posexplode("dates").alias("date_no", "flight_date"),
    )
    searches = cross_join_sites(
        flights.withColumn("jalali_date", jalali_date("flight_date")), site_rules
    )
    position = aliased_columns(
        position="((route_no - 1) * date_count + date_no) * sites + site_no + 1"
    )
    return searches.select(
        "same_day", *position, "priority", *SERIES_KEY, "jalali_date", "url_template"
    )


def with_urls(grid: DataFrame) -> DataFrame:
    """Render `url_template` into the `url` to fetch. Sites expect dates in the Persian (Jalali) calendar."""
    replacements = [
        ("{date}", F.col("jalali_date")),
        ("{origin}", F.lower("origin")),
        ("{destination}", F.lower("destination")),
    ]
    return grid.withColumn("url", replace_each("url_template", replacements)).drop(
        "url_template"
    )


def compute_search_coverage(
    routes: DataFrame,
    site_rules: DataFrame,
    log: DataFrame,
    errors: DataFrame,
    now: datetime,
    end_date: date,
) -> DataFrame:
    """Count the priced, empty, failed and unchecked flight dates per planned site and route over the last 24 hours."""
    today = now.date()
    planned_date_count = max((end_date - today).days + 1, 0)
    outcomes = log.select(
        *CHECK_KEY,
        *aliased_columns(
            outcome=f"CASE WHEN {IS_OFFER} THEN 1 WHEN {IS_NO_RESULTS} THEN 2 END"
        ),
    )
    outcomes = outcomes.unionByName(
        errors.select(*CHECK_KEY, *aliased_columns(outcome="3"))
    )
    in_last_day = (F.col("timestamp_utc") >= now - timedelta(days=1)) & (
        F.col("timestamp_utc") < now
    )
    counts = (
        outcomes.filter(in_last_day & F.col("flight_date").between(today, end_date))
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(best="min(outcome)"))
        .groupBy("site", *ROUTE_KEY)
        .agg(
            *aliased_columns(
                priced="count_if(best = 1)",
                no_results="count_if(best = 2)",
                failed="count_if(best = 3)",
            )
        )
    )
    plan = cross_join_sites(routes.select(*ROUTE_KEY).distinct(), site_rules).select(
        "site", *ROUTE_KEY
    )
    coverage = plan.join(counts, ["site", *ROUTE_KEY], "left").fillna(0)
    return coverage.select(
        "*",
        *aliased_columns(
            unchecked=f"{planned_date_count} - priced - no_results - failed"
        ),
    )
