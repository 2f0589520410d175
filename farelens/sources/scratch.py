"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelens.sources.files import ManagedFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session, on one machine, may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or else at application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running streams."""
    scope_dir = ManagedFolder(spark, _get_application_folder(spark))
    token = _scope_folder.set(str(scope_dir))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def materialize(
    rows: DataFrame, label: str, compression: str | None = None, dictionary: bool = True
) -> DataFrame:
    """Checkpoint rows to Parquet for reuse, truncating lineage. Hashes write faster without `dictionary` encoding."""
    path = new_scratch_path(rows.sparkSession, label)
    writer = (
        rows.write
        if dictionary
        else rows.write.option("parquet.enable.dictionary", False)
    )
    writer.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        app_dir = ManagedFolder(spark, checkpoint_dir)
        app_dir.remove_at_exit()
        _application_folders[cache_key] = str(app_dir)
    return _application_folders[cache_key]
