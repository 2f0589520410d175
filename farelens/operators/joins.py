"""Joins for data whose left side may be skewed on the join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can split skewed partitions.

    AQE only splits a join that has its own shuffles, not one that reuses an upstream aggregate's partitioning
    or whose partitioning a downstream operator relies on. Adding a hash as an extra join key prevents both.
    """
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn("_key", key_hash)
        .join(right.withColumn("_key", key_hash), ["_key", *keys], how)
        .drop("_key")
    )
