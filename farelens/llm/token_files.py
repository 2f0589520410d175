"""Write a corpus as compact binary token files for a training data loader, and read them back.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one Stream VByte data byte.
The output directory contains `shards/*.tok` and a Parquet `manifest` listing them. Each shard is self-contained:

    header    `MAGIC` and four counts: ranks, documents, control bytes, data bytes (little-endian, 64 bits each)
    ranks     the token id of each rank (32 bits each)
    index     one `INDEX` record per document
    control   the control bytes of all documents; each document is padded with rank 0 to a group boundary
    data      the data bytes of all documents

Each task attempt writes uniquely named shards, and the manifest lists only those from committed attempts, so
executor loss or speculative execution cannot corrupt the output.
"""

import os
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import arrays, stream_vbyte
from farelens.llm.token_ids import TextEncoder
from farelens.sources.files import Location
from farelens.sources.scratch import materialize, new_scratch_path, scratch_scope
from farelens.sources.tables import write_parquet

MAGIC = b"TOKVB001"
INDEX = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
_SECTIONS = (np.dtype("<u4"), INDEX, np.dtype("u1"), np.dtype("u1"))
_ENCODED_BYTES = 3 << 20
_DECODED_TOKENS = 1 << 19


def write_token_files(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write to the new directory `output_path` by ascending `doc_id`.

    Returns the manifest: each shard's `file`, `n_docs`, `n_tokens` and `start` (its global token offset). A shard
    is closed once it reaches `shard_bytes`; documents never span shards. Null and empty texts yield only `end_id`.
    All rows are written, including duplicates. Null ids sort last, and ties are ordered by their encoded bytes.
    Other columns are ignored, and empty input produces an empty manifest. Executors write through PyArrow, so
    `output_path` must be on a shared file system that PyArrow supports, such as NFS, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    output_dir = Location(spark, output_path)
    if output_dir.exists():
        raise FileExistsError(output_path)
    Location(spark, f"{output_path}/shards").make_folder()
    arrays.configure_batch_size(spark)

    with scratch_scope(spark):
        tokenized, id_type = _tokenize_documents(
            docs, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
        )
        ranked_ids = _rank_ids_by_frequency(tokenized, id_type)
        # Spark's built-in range partitioning would compress every document a second time just to sample the ids.
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bounds = tokenized.approxQuantile(
            "doc_id",
            [n / n_partitions for n in range(1, n_partitions + 1)],
            0.1 / n_partitions,
        )[:-1]
        compressed = _compress_documents(
            tokenized, id_type, ranked_ids, bounds
        ).repartitionById(n_partitions, "task")
        sorted_docs = compressed.sortWithinPartitions(
            F.asc_nulls_last("doc_id"), "data", "control"
        )
        shards = materialize(
            _write_shards(sorted_docs, str(output_dir), ranked_ids, shard_bytes),
            "shards",
        )

        tokens_by_task = dict(shards.groupBy("task").sum("n_tokens").collect())
        task_offsets = accumulate(
            (
                tokens_by_task.get(task, 0)
                for task in range(max(tokens_by_task, default=0))
            ),
            initial=0,
        )
        start = F.from_json(F.lit(str(list(task_offsets))), "array<bigint>")[
            F.col("task")
        ] + F.col("start")
        return write_parquet(
            shards.withColumn("start", start).drop("task"), f"{output_path}/manifest"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (packed as little-endian uint32)."""
    base_dir = str(Location(spark, path))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            fs, shard_path = _resolve_path(base_dir, shard["file"])
            with fs.open_input_stream(shard_path) as stream:
                yield from decode_shard(stream.read(), shard["start"])

    manifest = spark.read.parquet(f"{path}/manifest")
    n_partitions = max(
        1, min(manifest.count(), 8 * spark.sparkContext.defaultParallelism)
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def decode_shard(content: bytes, start: int = 0) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents in batches of bounded token count. Does not require Spark."""
    if not content.startswith(MAGIC):
        raise ValueError("This is not a token shard.")
    counts = np.frombuffer(content, "<u8", len(_SECTIONS), len(MAGIC))
    sections = []
    byte_offset = len(MAGIC) + counts.nbytes
    for dtype, count in zip(_SECTIONS, counts.tolist()):
        sections.append(np.frombuffer(content, dtype, count, byte_offset))
        byte_offset += sections[-1].nbytes
    ranked_ids, index, control, data = sections

    lengths = index["n_tokens"].astype(np.int64)
    starts = start + arrays.lengths_to_offsets(lengths)
    group_offsets = arrays.lengths_to_offsets(_count_groups(lengths))
    data_offsets = arrays.lengths_to_offsets(index["data_bytes"])
    for part in arrays.slice_by_size(lengths, _DECODED_TOKENS):
        lo, hi = part.start, part.stop
        ranks = stream_vbyte.decode(
            control[group_offsets[lo] : group_offsets[hi]],
            data[data_offsets[lo] : data_offsets[hi]],
        )
        ids = ranked_ids[ranks]
        token_offsets = (group_offsets[part] - group_offsets[lo]) * stream_vbyte.GROUP
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][part].copy(), mask=~index["has_id"][part]
                ),
                "start": starts[part],
                "n_tokens": lengths[part],
                "ids": [
                    ids[offset : offset + length].tobytes()
                    for offset, length in zip(token_offsets, lengths[part])
                ],
            }
        )


def _resolve_path(base_dir: str, relative_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path. Hadoop path strings are unescaped, so URI-encode them first."""
    return FileSystem.from_uri(quote(f"{base_dir}/{relative_path}", safe=":/@"))


def _count_groups(lengths: np.ndarray) -> np.ndarray:
    return -(-lengths // stream_vbyte.GROUP)


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize once and materialize the raw ids, which are reused for frequency counting and compression."""
    id_type = np.dtype(
        "<u2"
        if max(TextEncoder(tokenizer_json).id_limit - 1, end_id) < 1 << 16
        else "<u4"
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so disable tokenizer threading by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            for part in arrays.slice_texts(batch["text"], _ENCODED_BYTES):
                tokens = encoder.encode(batch["text"][part])
                offsets = tokens.offsets.to_numpy()
                ids = np.insert(
                    tokens.values.to_numpy().astype(id_type), offsets[1:], end_id
                )
                packed = arrays.from_byte_buffers(
                    ids, (offsets + np.arange(len(offsets))) * id_type.itemsize
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][part], "ids": packed.cast(pa.binary())}
                )

    path = new_scratch_path(docs.sparkSession, "token-ids")
    schema = "doc_id bigint, ids binary"
    texts = docs.select(
        F.col("doc_id").cast("bigint"), arrays.clean_text().alias("text")
    )
    texts.mapInArrow(tokenize_partition, schema).write.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(schema).parquet(path), id_type


def _rank_ids_by_frequency(tokenized: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Return the distinct token ids by descending frequency, then id. Collects at most one row per vocabulary entry."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(arrays.to_byte_buffers(batch["ids"])[0].view(id_type))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    counts = (
        tokenized.select("ids")
        .mapInArrow(count_tokens, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .collect()
    )
    return np.array(
        [token_id for token_id, _ in sorted(counts, key=lambda row: (-row[1], row[0]))],
        "<u4",
    )


def _compress_documents(
    tokenized: DataFrame, id_type: np.dtype, ranked_ids: np.ndarray, bounds: list[float]
) -> DataFrame:
    """Compress each document into control and data bytes, and assign its `doc_id` range partition as `task`."""
    id_to_rank = np.zeros(int(ranked_ids.max(initial=0)) + 1, np.uint32)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[part]
            for input_batch in batches
            for part in arrays.slice_texts(input_batch["ids"], 1 << 20)
        ):
            packed, offsets = arrays.to_byte_buffers(batch["ids"])
            ends = offsets[1:] // id_type.itemsize
            lengths = np.diff(offsets) // id_type.itemsize
            pad_positions = np.repeat(ends, -lengths % stream_vbyte.GROUP)
            control, data = stream_vbyte.encode(
                np.insert(id_to_rank.take(packed.view(id_type)), pad_positions, 0)
            )
            group_offsets = arrays.lengths_to_offsets(_count_groups(lengths))
            data_offsets = arrays.lengths_to_offsets(stream_vbyte.GROUP_BYTES[control])[
                group_offsets
            ]
            yield pa.record_batch(
                {
                    "task": np.searchsorted(
                        bounds, np.asarray(batch["doc_id"], float)
                    ).astype(np.int32),
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "control": arrays.from_byte_buffers(control, group_offsets).cast(
                        pa.binary()
                    ),
                    "data": arrays.from_byte_buffers(data, data_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    return tokenized.mapInArrow(
        compress_partition,
        "task int, doc_id bigint, n_tokens bigint, control binary, data binary",
    )


def _write_shards(
    compressed: DataFrame, output_dir: str, ranked_ids: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Write each partition to shards, preserving row order. `start` is the token offset within the partition."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, start = TaskContext.get(), 0
        for shard_index, docs in enumerate(_group_into_shards(batches, shard_bytes)):
            relative_path = f"shards/{context.partitionId():06d}-{shard_index:05d}-{context.taskAttemptId()}.tok"
            fs, shard_path = _resolve_path(output_dir, relative_path)
            with fs.open_output_stream(shard_path) as stream:
                stream.writelines(_serialise_shard(docs, ranked_ids))
            n_tokens = pc.sum(docs["n_tokens"]).as_py()
            entry = dict(
                task=context.partitionId(),
                file=relative_path,
                n_docs=len(docs),
                n_tokens=n_tokens,
                start=start,
            )
            yield pa.RecordBatch.from_pylist([entry])
            start += n_tokens

    return compressed.mapInArrow(
        write_partition,
        "task bigint, file string, n_docs bigint, n_tokens bigint, start bigint",
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in (
        input_batch[part]
        for input_batch in batches
        for part in arrays.slice_texts(input_batch["data"], shard_bytes // 4)
    ):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _serialise_shard(docs: pa.RecordBatch, ranked_ids: np.ndarray) -> list[bytes]:
    control, (data, data_offsets) = arrays.to_byte_buffers(docs["control"])[
        0
    ], arrays.to_byte_buffers(docs["data"])
    columns = [
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_valid(),
        docs["n_tokens"],
        np.diff(data_offsets),
    ]
    sections = [
        ranked_ids,
        np.rec.fromarrays([np.asarray(values) for values in columns], INDEX),
        control,
        data,
    ]
    counts = np.array([len(section) for section in sections], "<u8")
    return [MAGIC, *(section.tobytes() for section in [counts, *sections])]
