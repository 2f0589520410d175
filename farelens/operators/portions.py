"""Repartitioning based on row counts instead of bytes.

The log compresses to a few bytes per row, so a normally sized file split or shuffle partition can hold tens of
millions of rows. Sorts and aggregations repartition their input first so that each partition fits in memory.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.columns import aliased_columns
from farelens.schemas import SERIES_KEY

PARTITION_ROWS_SETTING = "spark.farelens.portionRows"
DEFAULT_PARTITION_ROWS = 1_000_000

# Up to this many partitions, Spark shuffles without buffering rows, so let partitions grow before exceeding it.
_SHUFFLE_BYPASS_THRESHOLD = 200
_MAX_PARTITION_SIZE_FACTOR = 4


def get_target_partition_rows(spark: SparkSession) -> int:
    """Return the target row count per sort or aggregation task. The setting affects query plans, never results."""
    return int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, size: str = "count(*)"
) -> DataFrame:
    """Hash-partition by `keys` so that aggregations and windows on them, or a superset, need no further shuffle.

    `size` is a SQL aggregate giving the number of rows a group produces. If any group exceeds the maximum partition
    size, partition by all columns instead to avoid skew. Input that fits in one partition is returned unchanged.
    """
    spark = df.sparkSession
    target_rows = get_target_partition_rows(df.sparkSession)
    total_rows, max_group_rows = (
        df.groupBy(*keys)
        .agg(*aliased_columns(_size=size))
        .selectExpr("sum(_size)", "max(_size)")
        .first()
    )
    if (total_rows or 0) <= target_rows:
        return df
    return df.repartition(
        _compute_partition_count(spark, total_rows),
        *(
            keys
            if max_group_rows <= _MAX_PARTITION_SIZE_FACTOR * target_rows
            else df.columns
        ),
    )


def repartition_by_range(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition by `sort_cols`, for writing to a small number of files."""
    total_rows = df.count()
    if total_rows <= get_target_partition_rows(df.sparkSession):
        return df.repartitionByRange(*sort_cols)
    return df.repartitionByRange(
        _compute_partition_count(df.sparkSession, total_rows), *sort_cols
    )


def _compute_partition_count(spark: SparkSession, total_rows: int) -> int:
    target_partitions = ceil(total_rows / get_target_partition_rows(spark))
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores,
        min(ceil(target_partitions / cores) * cores, _SHUFFLE_BYPASS_THRESHOLD),
        ceil(target_partitions / _MAX_PARTITION_SIZE_FACTOR),
    )
