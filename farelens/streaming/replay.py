"""Replay historical data through a stream in batches, to backfill its tables or test new rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.columns import column, aliased_columns
from farelens.operators.checks import offers
from farelens.schemas import CHECK_KEY
from farelens.sources.files import Location
from farelens.sources.scratch import materialize
from farelens.sources.store import Store
from farelens.streaming.runner import read_parquet_stream


def split_into_batches(
    df: DataFrame, order_by: Column | str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into similarly sized, consecutive ranges of a numeric column. Equal values share a batch."""
    batch_index = _assign_batch_index(df, order_by, num_batches)
    return [df.filter(batch_index == index) for index in range(num_batches)]


def split_log_by_check(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the log into batches in append order, assigning all of a check's offers to the batch of its first offer."""
    indexed_df = log.withColumn(
        "part", _assign_batch_index(log, "row_seq", num_batches)
    )
    batch_ranges_df = (
        offers(indexed_df)
        .groupBy(*CHECK_KEY)
        .agg(*aliased_columns(first_part="min(part)", last_part="max(part)"))
    )
    split_checks_df = materialize(
        batch_ranges_df.filter("first_part < last_part"), "straddling-checks"
    )
    joined_df = indexed_df.join(split_checks_df, CHECK_KEY, "left")
    return [
        joined_df.filter(f"coalesce(first_part, part) = {index}").select(*log.columns)
        for index in range(num_batches)
    ]


def replay(
    start: Callable[..., StreamingQuery],
    store: Store,
    *sources: Sequence[DataFrame],
    **options: object,
) -> None:
    """Write one batch per source at a time, running `start(*streams, store, **options)` to completion after each.

    The query resumes from its checkpoint every time, like a scheduled stream.
    """
    input_dir = f"{store.root}/_replayed/{start.__name__}"
    if Location(store.spark, input_dir).exists():
        raise FileExistsError(
            f"{input_dir}: replaying into this store again would count its rows twice"
        )
    for batch_dfs in zip(*sources, strict=True):
        streams = []
        for source_index, batch_df in enumerate(batch_dfs):
            batch_df.write.mode("append").parquet(f"{input_dir}/{source_index}")
            streams.append(
                read_parquet_stream(
                    store.spark, f"{input_dir}/{source_index}", batch_df.schema.toDDL()
                )
            )
        start(*streams, store, **options).awaitTermination()


def _assign_batch_index(
    df: DataFrame, order_by: Column | str, num_batches: int
) -> Column:
    value = column(order_by).cast("double")
    boundaries = df.select(value.alias("value")).approxQuantile(
        "value", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    return sum(((value > boundary).cast("int") for boundary in boundaries), F.lit(0))
