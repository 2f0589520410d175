"""Intermediate job outputs for debugging why a row was logged, an alert was raised or a fare was reported."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.jobs.collector import collect
from farelens.jobs.ingest import ingest
from farelens.jobs.tables import LOG, OUTBOX
from farelens.operators import (
    checks,
    digest,
    drops,
    history,
    pages,
    search_plan,
    signals,
    trends,
)
from farelens.operators.joins import skew_join
from farelens.operators.ordering import ROW_NUMBER, Ordering
from farelens.plans.common import (
    create_collector_store,
    load_parsed_searches,
    horizon,
    create_log_store,
    load_page_entries,
    read_pages_and_rules,
    unpacked,
)
from farelens.plans.defaults import LAST_FLIGHT_DATE, NOW, TODAY
from farelens.rules import DIGEST_RULES
from farelens.schemas import (
    CHECK_KEY,
    FLIGHT_KEY,
    LOGGED_COLUMNS,
    OFFER_COLUMNS,
    ROUTE_KEY,
    SERIES_KEY,
)
from farelens.sources.csv_log import read_csv_records
from farelens.sources.scratch import materialize
from farelens.sources.state_files import read_state_entries
from farelens.sources.tables import read_table


def date_spine(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    end_date: date = LAST_FLIGHT_DATE,
) -> DataFrame:
    """Return one row per watched route and flight date to search."""
    routes_df = read_table(spark, data_dir, "watched_routes").select(
        "priority", *ROUTE_KEY
    )
    return search_plan.explode_route_dates(routes_df, today, end_date)


def search_grid(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    end_date: date = LAST_FLIGHT_DATE,
) -> DataFrame:
    """Return the numbered searches for a full run, with each site's URL template."""
    routes_df = read_table(spark, data_dir, "watched_routes")
    rules_df = read_table(spark, data_dir, "site_rules")
    return search_plan.build_search_grid(routes_df, rules_df, today, end_date).drop(
        "same_day", "jalali_date"
    )


def search_urls(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    end_date: date = LAST_FLIGHT_DATE,
) -> DataFrame:
    """Return the URLs for a full run, numbered in fetch order."""
    routes_df = read_table(spark, data_dir, "watched_routes")
    rules_df = read_table(spark, data_dir, "site_rules")
    requests_df = search_plan.with_urls(
        search_plan.build_search_grid(routes_df, rules_df, today, end_date)
    )
    return requests_df.select("position", "jalali_date", "url")


def page_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsing rule for each search, or the error that prevents it from being parsed."""
    with_rules_df = pages.with_site_rules(*read_pages_and_rules(spark, data_dir))
    return with_rules_df.select(
        "search_seq", "site", "price_selector", "airline_selector", "currency", "error"
    ).distinct()


def page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price and airline strings extracted from each successful search, before pairing."""
    return (
        load_parsed_searches(spark, data_dir)
        .filter("error IS NULL")
        .select("search_seq", "prices", "airlines")
    )


def offer_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paired airline and price strings with their search metadata."""
    raw_offers_df = pages.raw_offers(load_page_entries(spark, data_dir))
    return raw_offers_df.select(
        *pages.SEARCH_COLUMNS, "position", "airline", "price_text", "currency", "notes"
    )


def run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows that ingesting the pages would produce, without writing them."""
    return pages.log_rows(load_page_entries(spark, data_dir)).select(
        *pages.PAGE_ROW_COLUMNS
    )


def offer_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted offers whose price parses as a number."""
    return checks.offers(run_rows(spark, data_dir))


def empty_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored searches that succeeded but had no results."""
    return checks.no_results(run_rows(spark, data_dir)).select(*pages.SEARCH_COLUMNS)


def log_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the pages and return the full price log, including the appended rows."""
    store = create_log_store(spark, data_dir, out)
    ingest(store, *read_pages_and_rules(spark, data_dir))
    return store.read(LOG).select(*LOGGED_COLUMNS)


def alert_outbox(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the collector and return its outbox messages with their idempotency key, send order and text."""
    store = create_collector_store(spark, data_dir, out)
    collect(store, *read_pages_and_rules(spark, data_dir))
    return store.read(OUTBOX).select(
        "message_id", "timestamp_utc", "position", "kind", "message"
    )


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed records from the uploaded CSV logs without importing them."""
    records_df = read_csv_records(spark, unpacked(spark, data_dir, "log_files"))
    return records_df.filter("status = 'ok'").select(
        "file_id", "record_no", *LOGGED_COLUMNS
    )


def signal_state_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry in the uploaded state files with its validation error, if any."""
    entries_df = read_state_entries(spark, unpacked(spark, data_dir, "state_files"))
    return entries_df.select("file_id", "key", "last_sent_price", "problem")


def priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers in the price log (rows with a finite price)."""
    return checks.offers(_read_price_log(spark, data_dir))


def no_result_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged searches that had no results."""
    return checks.no_results(_read_price_log(spark, data_dir)).select(
        "row_seq", *CHECK_KEY
    )


def horizon_filter(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the offers for flights departing within the digest horizon."""
    return checks.filter_departure_window(
        priced_rows(spark, data_dir), today, DIGEST_RULES.horizon_days
    )


def lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price log with route label and hours-to-departure columns added."""
    return checks.with_lead_time(_read_price_log(spark, data_dir))


def check_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum price for each check."""
    return checks.check_prices(_read_price_log(spark, data_dir))


def best_known_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time minimum price for each series."""
    return checks.best_prices(_read_price_log(spark, data_dir))


def prior_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's opening baseline: the minimum price of the earlier checks in its series."""
    return drops.compute_opening_baselines(_read_price_log(spark, data_dir))


def drop_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message text for each price drop alert."""
    return drops.drop_alerts(_read_price_log(spark, data_dir)).select(
        "row_seq", "timestamp_utc", "message"
    )


def touched_keys(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the keys of the series priced in the last 24 hours, which are candidates for a buy signal."""
    return signals.get_affected_series(
        _read_price_log(spark, data_dir).filter(
            F.col("timestamp_utc") >= now - timedelta(days=1)
        )
    )


def batch_history(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the full check history of the series priced in the last 24 hours."""
    return check_min_price(spark, data_dir).join(
        touched_keys(spark, data_dir, now), SERIES_KEY, "left_semi"
    )


def first_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's first offer with a non-zero price, which supplies the airline for a buy signal."""
    return (
        signals.priced_checks(_read_price_log(spark, data_dir))
        .filter("buyable")
        .select(*CHECK_KEY, "first_offer.*")
    )


def buy_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks where the fare was flat over the lookback window."""
    return (
        signals.compute_series_features(_read_price_log(spark, data_dir))
        .filter("flat")
        .select(*CHECK_KEY, "price", "min6", "max6", "mean6")
    )


def buy_tick_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks where the fare rose from near its historical minimum."""
    features_df = signals.compute_series_features(_read_price_log(spark, data_dir))
    return features_df.filter("tick_up").select(
        *CHECK_KEY, "price", "previous_price", "low"
    )


def buy_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks where the fare was near its historical minimum shortly before departure."""
    return (
        signals.compute_series_features(_read_price_log(spark, data_dir))
        .filter("urgency")
        .select(*CHECK_KEY, "price", "low", "days_out")
    )


def signal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks that trigger a buy signal after deduplicating repeated prices."""
    return signals.buy_signals(_read_price_log(spark, data_dir)).select(
        *CHECK_KEY, "price"
    )


def coverage_counts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the offers, routes and flight dates covered by the digest."""
    return digest.summarise_coverage(
        digest.flight_totals(horizon(spark, data_dir, today))
    )


def cheapest_now(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the cheapest current fare for departures in the next 20 days."""
    return digest.cheapest_now(horizon(spark, data_dir, today).current)


def cheapest_by_route(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the cheapest current fare per route for departures in the next 20 days."""
    return digest.cheapest_by_route(horizon(spark, data_dir, today).current)


def best_flight_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the full offer history of each route's currently cheapest flight."""
    offers_df = horizon_filter(spark, data_dir, today)
    return skew_join(
        offers_df, cheapest_by_route(spark, data_dir, today), FLIGHT_KEY, "left_semi"
    ).select(*OFFER_COLUMNS)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flight's price trend as falling, rising or stable."""
    return trends.compute_trend_and_floor(_read_price_log(spark, data_dir)).select(
        *FLIGHT_KEY, "checks", "trend"
    )


def price_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's minimum price and how long it has been the minimum."""
    return trends.compute_trend_and_floor(_read_price_log(spark, data_dir)).drop(
        "last_price", "trend"
    )


def digest_report(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the lines of the brief digest sent to the chat. A missing log is reported as having no prices."""
    log_df = read_table(spark, data_dir, "price_log", missing_ok=True)
    return digest.daily_digest(log_df, today, brief=True).select(
        "section", "position", "line"
    )


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range of each series with offers, cheapest first."""
    return history.get_price_ranges(
        history.series_summary(_read_price_log(spark, data_dir))
    )


def no_results_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time of each series' latest search with no results, shortest first."""
    return history.get_no_results_lead_times(
        history.series_summary(checks.no_results(_read_price_log(spark, data_dir)))
    )


def ranked_reports(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Union four rankings: minimum price, no-results lead time, route median price and weekday mean price."""
    summary_df = materialize(
        history.series_summary(_read_price_log(spark, data_dir)), "series-summary"
    )
    digest_horizon = horizon(spark, data_dir, today)
    reports = {
        "min_price": (summary_df, SERIES_KEY),
        "no_results_hours": (summary_df, SERIES_KEY),
        "median_price": (digest.rank_routes_by_median_price(digest_horizon), ROUTE_KEY),
        "mean_price": (digest.rank_weekdays_by_mean_price(digest_horizon), ["weekday"]),
    }
    report_dfs = (
        df.select(
            *aliased_columns(
                report=F.lit(measure), subject=F.concat_ws(" ", *keys), measure=measure
            )
        )
        for measure, (df, keys) in reports.items()
    )
    combined_df = reduce(DataFrame.unionByName, report_dfs).filter(
        "measure IS NOT NULL"
    )
    return Ordering(["report"], ["measure", "subject"], split=True).scan(
        combined_df, position=ROW_NUMBER
    )


def _read_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_log")
