"""Read file streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.sources.files import Location
from farelens.sources.scratch import scratch_scope
from farelens.sources.store import Store, Transaction

_SIZE_LIMITED = "cut_by_size"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet data from `path`, which is either a directory to monitor or a single file.

    By default a micro-batch reads all pending files, keeping runs and checks that span files together. `max_bytes`
    splits a backlog into smaller batches, and is rejected by streams whose results it could change.
    """
    if Location(spark, path).is_file():
        # The file stream source only accepts a single file as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    elif not Location(spark, path).exists():
        Location(spark, path).make_folder()
    if not max_bytes:
        return spark.readStream.schema(schema).parquet(path)
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )
    return stream_df.select(
        *(
            stream_df[name].alias(name, metadata={_SIZE_LIMITED: True})
            for name in stream_df.columns
        )
    )


def require_complete_checks(stream_df: DataFrame) -> DataFrame:
    """Return the stream unchanged, or raise ValueError if a size limit could split a check across micro-batches."""
    if any(_SIZE_LIMITED in field.metadata for field in stream_df.schema):
        raise ValueError(
            "Alerts judge each check whole, so their batches cannot be limited by max_bytes."
        )
    return stream_df


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, at the trigger interval `every` or until available input is consumed.

    The batch ID is committed atomically with the output, so a batch that Spark retries after a restart is
    skipped if it was already applied. The checkpoint is kept under the store root.
    """
    last_batch_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.update() as txn:
            if batch_id <= txn.marks.get(last_batch_key, -1):
                # Consume the batch anyway: upstream stateful operators only commit their state once it has been read.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(txn, batch_df)
            txn.marks[last_batch_key] = batch_id

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.root}/_checkpoints/{name}"
    ).start()
