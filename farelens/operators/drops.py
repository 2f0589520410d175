"""Price drop alerts for offers significantly below the lowest known price of their series.

Each check's initial baseline is the series' lowest earlier price. Its offers are evaluated in page order,
and only an offer that triggers an alert updates the baseline. This state is local to the check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.functions.dates import days_to_departure
from farelens.functions.messages import format_drop_alert
from farelens.operators.checks import offers
from farelens.operators.joins import skew_join
from farelens.operators.ordering import PrecedingAggregate, Ordering, get_group_limit
from farelens.rules import ALERT_RULES, AlertRules
from farelens.schemas import CHECK_KEY, OFFER_COLUMNS, SERIES_KEY
from farelens.sources.scratch import materialize

IS_DROP = "price <= baseline * factor"

# A check is normally one or two result pages. Above this offer count, it is pruned before being collected into an array.
_LARGE_CHECK_THRESHOLD = 2_000
# The size of the Bloom filter on check keys, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 20


def compute_opening_baselines(
    log: DataFrame, ordering: Ordering | None = None
) -> DataFrame:
    """Return each priced check's minimum `price`, number of `offers` and `baseline`, the series' prior minimum."""
    checks = (
        offers(log)
        .groupBy(*CHECK_KEY)
        .agg(*aliased_columns(price="min(price)", offers="count(*)"))
    )
    return (ordering or Ordering.by_run(log)).scan(
        checks, baseline=PrecedingAggregate("min", "price")
    )


def drop_alerts(
    log: DataFrame, same_day: bool = False, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Replay the log to generate price drop alerts.

    Same-day mode has a tighter threshold and only alerts on the day of departure.
    """
    factor = rules.same_day_drop_factor if same_day else rules.drop_factor
    checks_with_drops = (
        compute_opening_baselines(log)
        .withColumn("factor", F.lit(factor))
        .filter(IS_DROP)
    )
    is_eligible = days_to_departure() == 0 if same_day else F.lit(True)
    checks_with_drops = materialize(
        checks_with_drops.filter(is_eligible), "falling-checks"
    )
    return with_drop_messages(
        detect_drops_in_checks(offers(log).filter(is_eligible), checks_with_drops),
        F.lit(same_day),
    )


def with_drop_messages(alerts: DataFrame, same_day: Column) -> DataFrame:
    """Add the percentage drop and the alert message."""
    with_drop_pct = alerts.withColumn(
        "drop_pct", F.expr("(1 - try_divide(price, baseline)) * 100")
    )
    return with_drop_pct.select(
        *OFFER_COLUMNS,
        "baseline",
        "drop_pct",
        format_drop_alert(same_day).alias("message"),
    )


def evaluate_drop_thresholds(
    log: DataFrame, threshold_pcts: Sequence[int] = (1, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Backtest each threshold, counting its alerts and how many fired at the series' all-time lowest price."""

    def with_later_low(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.reversed().scan(
            compute_opening_baselines(df, ordering),
            later_low=PrecedingAggregate("min", "price"),
        )

    thresholds = F.explode(F.lit(list(threshold_pcts))).alias("threshold_pct")
    checks = Ordering.by_run(log).apply(log, with_later_low)
    checks_by_threshold = checks.select("*", thresholds).select(
        "*",
        *aliased_columns(
            factor="(100 - threshold_pct) / 100",
            final_low="least(baseline, price, later_low)",
        ),
    )
    checks_with_drops = materialize(
        checks_by_threshold.filter(IS_DROP).drop("later_low"), "falling-checks"
    )
    counts = (
        detect_drops_in_checks(
            offers(log), checks_with_drops, [*CHECK_KEY, "threshold_pct"]
        )
        .groupBy(*CHECK_KEY, "threshold_pct")
        .agg(
            *aliased_columns(
                alerts="count(*)", at_final_low="count_if(price = final_low)"
            )
        )
        .groupBy(*SERIES_KEY, "threshold_pct")
        .agg(
            *aliased_columns(
                alerts="sum(alerts)",
                checks="count(*)",
                series_count="1L",
                at_final_low="sum(at_final_low)",
            )
        )
    )
    padded_counts = counts.unionByName(
        log.sparkSession.range(1).select(thresholds), allowMissingColumns=True
    )
    agg_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("alerts", "checks", "series_count", "at_final_low")
    }
    return padded_counts.groupBy("threshold_pct").agg(*aliased_columns(**agg_exprs))


def detect_drops_in_checks(
    offers_df: DataFrame, checks: DataFrame, keys: Sequence[str] = CHECK_KEY
) -> DataFrame:
    """Return the offers in `checks` that trigger an alert, each with the `baseline` it was compared against.

    `checks` holds materialized rows like those from `compute_opening_baselines`, unique by `keys`. The threshold
    is read from a `factor` column in either input.
    """
    group_limit = get_group_limit(offers_df.sparkSession)
    check_count, max_offers = checks.selectExpr(
        "count(*)", "coalesce(max(offers), 0)"
    ).first()
    if check_count > group_limit:
        offers_df = _apply_bloom_filter(offers_df, checks)
    joined = skew_join(offers_df.drop("notes"), checks.drop("price"), CHECK_KEY)
    # Thresholds only decrease, except when negative, so higher prices can be filtered out up front.
    candidates = joined.filter("price <= greatest(baseline * factor, 0)")
    if max_offers <= min(_LARGE_CHECK_THRESHOLD, group_limit):
        return _fold_drop_alerts(candidates, keys)
    is_large_check = F.col("offers") > min(_LARGE_CHECK_THRESHOLD, group_limit)
    pruned, repeated_zeros = _prune_candidates(
        candidates.filter(is_large_check), keys, split=max_offers > group_limit
    )
    return _fold_drop_alerts(
        candidates.filter(~is_large_check).unionByName(pruned), keys
    ).unionByName(repeated_zeros)


def _apply_bloom_filter(offers_df: DataFrame, checks: DataFrame) -> DataFrame:
    """Use a bounded-size Bloom filter to discard most offers not in `checks` before the shuffle."""
    key_hash = f"xxhash64({', '.join(CHECK_KEY)})"
    bit_position_cols = aliased_columns(
        _word=f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})",
        _bit=f"shiftleft(1L, int({key_hash} & 63))",
    )
    bloom_filter = (
        checks.select(*bit_position_cols)
        .groupBy("_word")
        .agg(*aliased_columns(_bits="bit_or(_bit)"))
    )
    probed = offers_df.select("*", *bit_position_cols).join(
        F.broadcast(bloom_filter), "_word"
    )
    return probed.filter("_bits & _bit != 0").select(*offers_df.columns)


def _prune_candidates(
    candidates: DataFrame, keys: Sequence[str], split: bool
) -> tuple[DataFrame, DataFrame]:
    """Return candidates that need sequential evaluation, and those that always alert without changing the baseline.

    A positive price can only alert if it is below all preceding prices with the same threshold. A repeated zero
    alerts if and only if no preceding price was negative.
    """
    preceding_min = PrecedingAggregate("min", "price")
    df = Ordering([*keys, "factor"], ["row_seq"], split).scan(
        candidates, own_low=preceding_min
    )
    df = Ordering(keys, ["row_seq"], split).scan(df, check_low=preceding_min)
    pruned = df.filter(
        "price < 0 OR coalesce(price < if(price = 0, check_low, own_low), true)"
    )
    repeated_zeros = df.filter(
        "price = 0 AND check_low = 0 AND baseline >= 0"
    ).withColumn("baseline", F.lit(0.0))
    return pruned.select(*candidates.columns), repeated_zeros.select(
        *candidates.columns
    )


def _fold_drop_alerts(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold over each check's offers in page order, using the latest alert's price as the baseline."""

    def append_if_drop(alerts: Column, offer: Column) -> Column:
        baseline = F.coalesce(
            F.try_element_at(alerts, F.lit(-1))["price"], offer["baseline"]
        )
        updated_alerts = F.array_append(alerts, offer.withField("baseline", baseline))
        return F.when(
            offer["price"] <= baseline * offer["factor"], updated_alerts
        ).otherwise(alerts)

    value_cols = [name for name in candidates.columns if name not in (*keys, "row_seq")]
    offer_arrays = candidates.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("row_seq", *value_cols))).alias("page")
    )
    return offer_arrays.select(
        *keys, F.inline(F.aggregate("page", F.slice("page", 1, 0), append_if_drop))
    )
