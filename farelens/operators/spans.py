"""Aggregate the time spans that cover each of many instants, without a range join.

The time axis is bisected recursively. Each span crosses exactly one midpoint at the coarsest level that puts
its endpoints in different cells, so it splits into a suffix of one cell and a prefix of the next. Within a cell
sorted towards that midpoint, the spans covering an instant are those that precede it, so a running aggregate
gives the result. Each span produces at most two rows, and each instant one row per level in use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.operators.ordering import Ordering, RunningAggregate
from farelens.sources.scratch import materialize

# Keeps pre-1970 timestamps positive so that their bit patterns sort chronologically.
_TIME_OFFSET = 2**62


def aggregate_covering_spans(
    spans: DataFrame, instants: DataFrame, **agg_funcs: str
) -> DataFrame:
    """For each distinct `instant`, aggregate the value columns of the spans with `first <= instant <= last`.

    Times are integers. `agg_funcs` maps each value column to "min", "max" or "sum". The result is null where no
    span covers the instant.
    """
    value_aggs = aliased_columns(
        **{name: f"{func}({name})" for name, func in agg_funcs.items()}
    )
    merged_spans = (
        spans.filter("first <= last").groupBy("first", "last").agg(*value_aggs)
    )
    level_sql = f"length(bin((first + {_TIME_OFFSET}) ^ (last + {_TIME_OFFSET}))) - 1"
    endpoints = merged_spans.select(
        *agg_funcs,
        *aliased_columns(
            level=level_sql, instant="explode(array_distinct(array(first, last)))"
        ),
    )
    endpoints = materialize(endpoints, "span-ends")
    levels = [row.level for row in endpoints.select("level").distinct().collect()] or [
        0
    ]

    probes = (
        instants.select("instant")
        .distinct()
        .select("*", F.explode(F.lit(levels)).alias("level"))
    )
    events = endpoints.withColumn("is_probe", F.lit(False))
    events = events.unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    cell_events = events.withColumn(
        "cell", F.expr(f"shiftright(instant + {_TIME_OFFSET}, level)")
    )
    cell_events = cell_events.withColumn(
        "inwards", F.expr("if(cell & 1 = 0, instant, -instant)")
    )
    ordering = Ordering.measured(
        cell_events, ["level", "cell"], ["inwards", "is_probe"]
    )
    with_running_aggs = ordering.scan(
        cell_events,
        **{
            f"covering_{name}": RunningAggregate(func, name)
            for name, func in agg_funcs.items()
        },
    )
    probe_results = with_running_aggs.filter("is_probe").select(
        "instant", *aliased_columns(**{name: f"covering_{name}" for name in agg_funcs})
    )
    return probe_results.groupBy("instant").agg(*value_aggs)
