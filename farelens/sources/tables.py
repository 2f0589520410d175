"""Helpers for plain Parquet tables, which are always read with an explicit schema."""

from pyspark.sql import Column, DataFrame, SparkSession

from farelens.schemas import INPUT_TABLES
from farelens.sources.files import Location

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_SMALL_FILE_BYTES = 256 << 10
_SMALL_SPLITS_PER_TASK = 16


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) WHERE false"
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str, missing_ok: bool = False
) -> DataFrame:
    """Read a Parquet file or directory. With `missing_ok`, a missing path yields an empty DataFrame."""
    if missing_ok and not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_column: str, max_open_files: int = 128
) -> None:
    """Write `df` partitioned by `partition_column`. A task only sorts if it needs more than `max_open_files` writers."""
    conf = df.sparkSession.conf
    previous_limit = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, max_open_files)
    try:
        df.write.partitionBy(partition_column).parquet(path)
    finally:
        conf.set(_OPEN_FILES_SETTING, previous_limit)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read the input table stored at `<data_dir>/<name>.parquet`."""
    return read_parquet(
        spark, table_path(data_dir, name), INPUT_TABLES[name], missing_ok
    )


def coalesce_small_files(files_df: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` directly from a file scan, coalescing small files while large ones are split as usual."""
    small_files_df, large_files_df = (
        files_df.filter(f"_metadata.file_size {op} {_SMALL_FILE_BYTES}").select(
            *columns
        )
        for op in ("<", ">=")
    )
    # Spark packs only a few dozen files into a task however small they are, so task overhead would dominate.
    num_partitions = small_files_df.rdd.getNumPartitions() // _SMALL_SPLITS_PER_TASK
    return large_files_df.unionByName(
        small_files_df.coalesce(
            max(num_partitions, files_df.sparkSession.sparkContext.defaultParallelism)
        )
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table across all cores before expensive per-row work.

    A large table already has enough input splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
