"""Data quality checks for the price log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import column, aliased_columns
from farelens.functions.dates import days_to_departure
from farelens.functions.prices import (
    IS_MISMATCH,
    IS_NO_RESULTS,
    IS_OFFER,
    IS_POSITIVE_OFFER,
)
from farelens.operators.joins import skew_join
from farelens.operators.ordering import PrecedingAggregate, Ordering, get_group_limit
from farelens.operators.portions import repartition_by_keys
from farelens.schemas import CHECK_KEY, LOGGED_COLUMNS, SERIES_KEY
from farelens.sources.scratch import materialize


def suspect_rows(log: DataFrame, currency: str = "IRT") -> DataFrame:
    """Return the rows that fail validation, with the names of the violated rules in `rules`."""
    marked_log = Ordering.measured(log, SERIES_KEY).apply(log, _mark_duplicates)
    rules = {
        "bad_price": f"NOT {IS_POSITIVE_OFFER}",
        "missing_price": f"price IS NULL AND NOT {IS_NO_RESULTS}",
        "priced_no_results": f"price IS NOT NULL AND {IS_NO_RESULTS}",
        "no_airline": f"{IS_OFFER} AND coalesce(airline, '') = ''",
        "odd_currency": F.expr(IS_OFFER) & ~F.col("currency").eqNullSafe(currency),
        "mismatch": IS_MISMATCH,
        "departed": days_to_departure() < 0,
        "repeat": "row_seq > original",
    }
    violated_rules = F.concat_ws(
        ",", *(F.when(column(condition), name) for name, condition in rules.items())
    )
    return marked_log.filter(violated_rules != "").select(
        *log.columns, F.split(violated_rules, ",").alias("rules")
    )


def _mark_duplicates(log: DataFrame, by_series: Ordering) -> DataFrame:
    """Add `original`, the lowest `row_seq` in each group of duplicate rows."""
    if not by_series.split:
        # Lead with the hash so that the sort rarely has to compare the remaining columns.
        duplicate_window = Window.partitionBy(F.xxhash64(*CHECK_KEY), *LOGGED_COLUMNS)
        has_complete_key = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in CHECK_KEY)
        )
        return repartition_by_keys(log).withColumn(
            "original",
            F.when(has_complete_key, F.min("row_seq").over(duplicate_window)),
        )
    # Use a struct in the join key: struct equality matches null with null and NaN with NaN.
    content = F.struct(
        *(name for name in LOGGED_COLUMNS if name not in CHECK_KEY)
    ).alias("content")
    row_counts = log.groupBy(*LOGGED_COLUMNS).agg(
        *aliased_columns(original="min(row_seq)", copies="count(*)")
    )
    duplicates = row_counts.filter("copies > 1").select(*CHECK_KEY, content, "original")
    return skew_join(
        log.select("*", content), duplicates, [*CHECK_KEY, "content"], "left"
    ).drop("content")


def summarize_audit(flagged_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Count violations per site and rule, alongside each site's total row count."""
    violations = flagged_rows.select(
        "site", "row_seq", F.explode("rules").alias("rule_name")
    )
    counts = violations.groupBy("site", "rule_name").agg(
        *aliased_columns(flagged_rows="count(*)", first_row_seq="min(row_seq)")
    )
    return counts.join(
        log.groupBy("site").agg(*aliased_columns(site_rows="count(*)")), "site"
    )


def find_late_runs(log: DataFrame) -> DataFrame:
    """Return the runs with late-arriving rows (appended after those of a newer run) and their maximum delay.

    The log is aggregated into fixed-width buckets of `row_seq`, whose uniqueness bounds the bucket size. Most
    buckets contain a single run and are evaluated as a unit; only the rest are evaluated row by row.
    """
    bucketed_log = log.select(
        "row_seq",
        "timestamp_utc",
        *aliased_columns(stretch=f"row_seq DIV {get_group_limit(log.sparkSession)}"),
    )
    bucket_aggs = aliased_columns(
        oldest="min(timestamp_utc)", newest="max(timestamp_utc)", size="count(*)"
    )
    bucket_ordering = Ordering([], ["stretch"], split=True)
    buckets = bucket_ordering.scan(
        bucketed_log.groupBy("stretch").agg(*bucket_aggs),
        seen=PrecedingAggregate("max", "newest"),
    )
    buckets = materialize(buckets, "stretches")

    single_run_buckets = buckets.filter("oldest = newest").select(
        *aliased_columns(timestamp_utc="oldest"), "seen", "size"
    )
    bucket_window = Window.partitionBy("stretch").orderBy("row_seq")
    multi_run_rows = bucketed_log.join(
        buckets.filter("oldest < newest"), "stretch"
    ).select(
        "timestamp_utc",
        *aliased_columns(
            seen=F.greatest("seen", F.max("timestamp_utc").over(bucket_window)),
            size="1L",
        ),
    )
    lateness_aggs = aliased_columns(
        log_rows="sum(size)",
        late_rows="sum(size) FILTER (WHERE seen > timestamp_utc)",
        max_delay_seconds="(unix_micros(max(seen)) - unix_micros(timestamp_utc)) / 1e6",
    )
    return (
        single_run_buckets.unionByName(multi_run_rows)
        .groupBy("timestamp_utc")
        .agg(*lateness_aggs)
        .filter("late_rows > 0")
    )
