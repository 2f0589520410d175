"""Collector health metrics for runs, sites and failed searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import utc_date
from farelens.functions.prices import IS_NO_RESULTS, IS_OFFER
from farelens.operators.checks import summarise_checks
from farelens.operators.ordering import PrecedingAggregate, Ordering
from farelens.sources.scratch import materialize

# Empty searches alone are normal. Failures without any offers suggest that the collector is blocked.
IS_UNHEALTHY = "(offers = 0 AND failures > 0)"


def run_health(log: DataFrame, errors: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows, offers, empty searches and failures per run and any `group_cols`. Supports streaming inputs."""
    keys = [*group_cols, "timestamp_utc"]
    log_events = log.select(
        *keys, *aliased_columns(offer=IS_OFFER, empty=IS_NO_RESULTS, failed="false")
    )
    error_events = errors.select(
        *keys, *aliased_columns(offer="false", empty="false", failed="true")
    )
    agg_exprs = aliased_columns(
        logged_rows="count_if(NOT failed)",
        offers="count_if(offer)",
        no_results="count_if(empty)",
        failures="count_if(failed)",
    )
    return (
        log_events.unionByName(error_events)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("warn", F.expr(IS_UNHEALTHY))
    )


def sample_run_errors(errors: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return each run's first `sample_size` failures as formatted lines, with its total failure count.

    Spark applies the per-run limit map-side.
    """
    position = F.row_number().over(
        Window.partitionBy("timestamp_utc").orderBy("search_seq")
    )
    first_errors = errors.withColumn("position", position).filter(
        f"position <= {sample_size}"
    )
    failure_counts = errors.groupBy("timestamp_utc").agg(
        *aliased_columns(failures="count(*)")
    )
    line = aliased_columns(
        line="concat(site, ' ', origin, '-', destination, ' ', string(flight_date), ': ', error)"
    )
    return first_errors.join(failure_counts, "timestamp_utc").select(
        "timestamp_utc", "position", "search_seq", "failures", *line
    )


def find_blocked_streaks(
    log: DataFrame, errors: DataFrame, min_runs: int = 3
) -> DataFrame:
    """Find streaks of at least `min_runs` consecutive runs in which a site had failures and no offers."""
    runs = materialize(
        run_health(log, errors, "site").drop("logged_rows", "no_results"), "site-runs"
    )
    reverse_ordering = Ordering.measured(runs, ["site"], ["timestamp_utc"]).reversed()
    runs_with_boundaries = reverse_ordering.scan(
        runs,
        broken_at=PrecedingAggregate("min", "if(warn, NULL, timestamp_utc)"),
        priced_at=PrecedingAggregate("min", "if(offers > 0, timestamp_utc, NULL)"),
    )
    streak_aggs = aliased_columns(
        started_at="min(timestamp_utc)",
        ended_at="max(timestamp_utc)",
        runs="count(*)",
        failures="sum(failures)",
        recovered_at="min(priced_at)",
    )
    streaks = (
        runs_with_boundaries.filter("warn")
        .groupBy("site", "broken_at")
        .agg(*streak_aggs)
    )
    return streaks.filter(f"runs >= {min_runs}").drop("broken_at")


def compute_daily_site_health(
    log: DataFrame,
    errors: DataFrame,
    lookback_days: int = 7,
    drift_threshold: float = 0.2,
) -> DataFrame:
    """Aggregate check outcomes by site and day.

    `drift` flags a spike in the share of empty checks, which may mean the site's selectors no longer match.
    """
    key_cols = ["site", utc_date().alias("check_date")]
    flag_cols = aliased_columns(
        checks="true", empty_checks="price IS NULL", mismatch_checks="mismatch"
    )
    events = summarise_checks(log).select(*key_cols, *flag_cols)
    events = events.unionByName(
        errors.select(*key_cols, *aliased_columns(failures="true")),
        allowMissingColumns=True,
    )
    agg_exprs = {
        name: f"count_if({name})"
        for name in ("checks", "empty_checks", "mismatch_checks", "failures")
    }
    lookback_window = (
        Window.partitionBy("site")
        .orderBy(F.unix_date("check_date"))
        .rangeBetween(-lookback_days, -1)
    )
    share_cols = aliased_columns(
        empty_share="try_divide(empty_checks, checks)",
        prior_share=F.try_divide(
            F.sum("empty_checks").over(lookback_window),
            F.sum("checks").over(lookback_window),
        ),
    )
    daily_stats = (
        events.groupBy("site", "check_date")
        .agg(*aliased_columns(**agg_exprs))
        .select("*", *share_cols)
    )
    return daily_stats.withColumn(
        "drift",
        F.expr(f"coalesce(empty_share > prior_share + {drift_threshold}D, false)"),
    )


def summarize_failure_causes(errors: DataFrame) -> DataFrame:
    """Group failures by the first line of their message, masking the site name and tokens containing digits."""
    first_line = F.replace(
        F.substring_index("error", "\n", 1), F.col("site"), F.lit("<site>")
    )
    pattern = F.regexp_replace(
        first_line, "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#"
    )
    normalized_errors = errors.select(pattern.alias("pattern"), "site", "timestamp_utc")
    run_aggs = aliased_columns(
        runs="count(DISTINCT timestamp_utc)",
        first_seen="min(timestamp_utc)",
        last_seen="max(timestamp_utc)",
    )
    site_aggs = aliased_columns(
        failures="sum(count)",
        sites="count(*)",
        top_site="min(struct(-count, site)).site",
    )
    causes = (
        normalized_errors.groupBy("pattern", "site")
        .count()
        .groupBy("pattern")
        .agg(*site_aggs)
    )
    causes = causes.join(normalized_errors.groupBy("pattern").agg(*run_aggs), "pattern")
    return causes.select(
        "pattern", "failures", "sites", "runs", "first_seen", "last_seen", "top_site"
    )
