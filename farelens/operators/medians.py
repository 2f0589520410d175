"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from farelens.functions.columns import aliased_columns
from farelens.operators.joins import skew_join
from farelens.operators.ordering import Ordering, RunningAggregate
from farelens.sources.scratch import materialize


def exact_median(
    df: DataFrame,
    grouping: Ordering,
    value_expr: str,
    output_column: str,
    weight: str = "1",
    alongside: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's median of `value_expr` as `output_column`, plus any aggregates in `alongside`.

    Each row counts `weight` times. Spark's built-in percentile keeps a group's values in one task's memory,
    so it is only used for small groups. Large groups are counted per distinct value, and the median is found
    from the cumulative count.
    """

    def compute_medians(subset: DataFrame, ordering: Ordering) -> DataFrame:
        keys = ordering.keys
        if not ordering.split:
            return subset.groupBy(*keys).agg(
                *alongside,
                *aliased_columns(
                    **{output_column: f"percentile({value_expr}, 0.5, {weight})"}
                ),
            )
        value_counts = subset.groupBy(*keys, *aliased_columns(_value=value_expr)).agg(
            *aliased_columns(_count=f"sum({weight})")
        )
        cumulative_counts = ordering.ordered_by("_value").scan(
            value_counts, _upto=RunningAggregate("sum", "_count")
        )
        totals = materialize(
            subset.groupBy(*keys).agg(
                *alongside, *aliased_columns(_total=f"sum({weight})")
            ),
            "group-totals",
        )
        middle_values = skew_join(cumulative_counts, totals, keys).filter(
            "_total BETWEEN 2 * (_upto - _count) AND 2 * _upto"
        )
        return (
            middle_values.groupBy(*totals.columns)
            .agg(
                *aliased_columns(**{output_column: "min(_value) / 2 + max(_value) / 2"})
            )
            .drop("_total")
        )

    return grouping.apply(df, compute_medians)
