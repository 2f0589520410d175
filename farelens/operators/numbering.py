"""Global row numbering and ranking."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.operators.ordering import ROW_INDEX_IN_PARTITION
from farelens.sources.scratch import materialize


def add_global_row_numbers(
    df: DataFrame, order: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add 1-based row numbers to a DataFrame of any size, and return it with its row count.

    The rows are sorted into one block per shuffle partition and materialized, so the result is cheap to
    reread. A row's number is its position in its block plus the total size of the preceding blocks.
    """
    indexed = df.orderBy(*order).select(
        "*",
        *aliased_columns(_block="spark_partition_id()", _place=ROW_INDEX_IN_PARTITION),
    )
    blocks = materialize(indexed, "numbered")
    sizes = dict(blocks.groupBy("_block").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(block, 0) for block in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    row_number_sql = f"array({', '.join(map(str, offsets))})[_block] + _place + 1"
    return (
        blocks.select(*df.columns, *aliased_columns(**{output_column: row_number_sql})),
        offsets[-1],
    )


def rank_small_result(df: DataFrame, *order: str, **totals: str) -> DataFrame:
    """Add a 1-based `position` and any global `totals` to a result of bounded size, such as a top-k list."""
    fields = [*order, *(name for name in df.columns if name not in order)]
    ranked = df.agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("ranked"),
        *aliased_columns(**totals),
    )
    return ranked.select(F.posexplode("ranked"), *totals).selectExpr(
        "pos + 1 AS position", "col.*", *totals
    )
