"""NumPy and Arrow helpers for processing batches of texts in bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Batches = Iterator[pa.RecordBatch]


def configure_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to `BATCH_BYTES`, unless the session already configures one."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def clean_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = 2 << 20
) -> Column:
    """Apply `func` to `clean_text` as a scalar Arrow UDF, passing it up to `max_bytes` of texts per call."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[row_slice]) for row_slice in slice_texts(texts, max_bytes)]
            )
        _release_memory()

    configure_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(clean_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    configure_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(
    texts: pa.Array, max_bytes: int, bytes_per_row: int = 16
) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + np.int64(bytes_per_row), max_bytes
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each item, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. This is the zero-copy inverse of `to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def deduplicate_chunks(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at the byte positions `split_points` and deduplicate, so costly work runs once per distinct chunk.

    Returns the distinct chunks, the sequence of chunk indices, and each text's offset into that sequence.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = from_byte_buffers(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def reassemble_chunks(
    values: pa.ListArray, chunk_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate per-chunk `values` into one list per text, using the output of `deduplicate_chunks`."""
    gathered = values.take(chunk_indices)
    return lists(gathered.offsets.to_numpy()[offsets], gathered.values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_space
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise texts and return their bytes, each word's start and length, and each text's offset into the words."""
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(is_separator(data), prepend=True))
    starts = boundaries[::2].copy()
    return data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with good avalanche behaviour."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    active, offset = np.flatnonzero(lengths > 8), 8
    while len(active):
        remaining = lengths[active] - offset
        hashes[active] = mix64(hashes[active]) + (
            blocks[starts[active] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        active, offset = active[remaining > 8], offset + 8
    return mix64(hashes)
