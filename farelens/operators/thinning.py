"""Downsample price series to the points needed for a step chart.

Prices are quantized to a logarithmic grid, and a quote is kept when it is more than two cells from the last
kept quote. This scan is sequential, but has only five possible states between quotes, because the last kept
cell is at most two from the current one. Each series is therefore split into chunks, each chunk is evaluated
from all five states, and composing the resulting transition tables gives each chunk's actual entry state.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.operators.checks import quotes
from farelens.operators.ordering import ROW_NUMBER, PrecedingAggregate, Lag, Ordering
from farelens.schemas import SERIES_KEY

_MAX_CELL_DISTANCE = 2


def downsample_quotes(
    log: DataFrame, tolerance: float = 0.02, min_chunk: int = 256
) -> DataFrame:
    """Downsample each series' quotes, always keeping the first, the last and the earliest at the minimum price.

    A dropped quote is within `tolerance` of the previous kept quote. Apart from those three, each kept quote
    differs from the previous kept quote by more than half of `tolerance`.
    """
    cell_width = 0.99 * math.log1p(tolerance) / (_MAX_CELL_DISTANCE + 1)
    quantized_quotes = quotes(log).withColumn(
        "cell", F.floor(F.log("price") / cell_width)
    )
    return Ordering.by_run(log).apply(
        quantized_quotes,
        lambda df, ordering: _downsample_chunks(
            _split_into_chunks(df, ordering, min_chunk)
        ),
    )


def _split_into_chunks(
    quantized_quotes: DataFrame, ordering: Ordering, min_chunk: int
) -> DataFrame:
    """Return one row per chunk of each series, with its `points` and boundary cells."""
    with_lookahead = ordering.reversed().scan(
        quantized_quotes,
        from_end=ROW_NUMBER,
        later_low=PrecedingAggregate("min", "price"),
    )
    numbered_quotes = ordering.scan(
        with_lookahead,
        place=ROW_NUMBER,
        earlier_low=PrecedingAggregate("min", "price"),
        cell_before=Lag("cell"),
    )

    # A chunk size of sqrt(series length) keeps both the points per chunk and the chunks per series small.
    chunk_id_sql = (
        f"(place - 1) DIV greatest({min_chunk}, ceil(sqrt(place + from_end)))"
    )
    is_required = (
        "place = 1 OR from_end = 1 OR (price < earlier_low AND price <= later_low)"
    )
    return numbered_quotes.groupBy(
        *SERIES_KEY, *aliased_columns(chunk=chunk_id_sql)
    ).agg(
        *aliased_columns(
            points=f"sort_array(collect_list(struct(timestamp_utc, price, cell, {is_required} AS required)))",
            cell_before="coalesce(min_by(cell_before, place), 0)",
            last_cell="max_by(cell, place)",
            has_next="min(from_end) > 1",
        )
    )


def _downsample_chunks(chunks: DataFrame) -> DataFrame:
    """Return the points to keep from each chunk. A state is the anchor (last kept cell) minus the last quote's cell."""

    def compute_exit_state(initial_state: Column) -> Column:
        return F.aggregate(
            "points", F.col("cell_before") + initial_state, _next_anchor
        ) - F.col("last_cell")

    transition_table = F.when(
        F.col("has_next"),
        F.transform(
            F.lit(list(range(-_MAX_CELL_DISTANCE, _MAX_CELL_DISTANCE + 1))),
            compute_exit_state,
        ),
    )
    preceding_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_transitions = chunks.withColumn(
        "tables", F.collect_list(transition_table).over(preceding_window)
    )
    entry_state = F.aggregate(
        "tables",
        F.lit(0),
        lambda state, table: table[state + _MAX_CELL_DISTANCE].cast("int"),
    )
    downsampled = with_transitions.select(
        *SERIES_KEY,
        F.inline(
            _downsample_points(F.col("points"), F.col("cell_before") + entry_state)
        ),
    )
    return downsampled.select(*SERIES_KEY, "timestamp_utc", "price")


def _should_keep_point(anchor: Column, point: Column) -> Column:
    return point["required"] | (F.abs(point["cell"] - anchor) > _MAX_CELL_DISTANCE)


def _next_anchor(anchor: Column, point: Column) -> Column:
    return F.when(_should_keep_point(anchor, point), point["cell"]).otherwise(anchor)


def _downsample_points(points: Column, anchor: Column) -> Column:
    def flag_point(acc: Column, point: Column) -> Column:
        keep_mask = F.concat(
            acc["marks"],
            F.when(_should_keep_point(acc["anchor"], point), "y").otherwise("n"),
        )
        return F.struct(
            *aliased_columns(anchor=_next_anchor(acc["anchor"], point), marks=keep_mask)
        )

    keep_mask = F.aggregate(
        points, F.struct(*aliased_columns(anchor=anchor, marks="''")), flag_point
    )["marks"]
    return F.array_compact(
        F.zip_with(
            points,
            F.split(keep_mask, ""),
            lambda point, flag: F.when(flag == "y", point),
        )
    )
