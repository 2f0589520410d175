"""NumPy implementations of the two `line_dedup` steps that process every word and every prefix entry."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelens.llm import arrays

_SLICE_BYTES = 1 << 19
_COUNT_PAGES = 64
_BATCHES_PER_CHUNK = 10
_MAX_LOOKAHEAD = 512


def summarise_lines(
    texts: DataFrame, numerator: int, denominator: int, n_buckets: int
) -> DataFrame:
    """Compute each non-blank line's location (`place`), `digest`, `size`, parity bitmaps and rarest-first `prefix`."""
    texts = texts.fillna("", ["text"])
    log_frequencies = _log_word_frequencies(texts, n_buckets)

    def summarise_batches(batches: arrays.Batches) -> arrays.Batches:
        for batch in _split_batches(batches):
            hashes, line_offsets, text_indices, line_nos = _hash_words_by_line(
                batch["text"]
            )
            tokens, set_offsets = _sorted_sets(
                log_frequencies[(hashes & n_buckets - 1).view(np.int64)] | hashes >> 8,
                line_offsets,
            )
            set_starts = set_offsets[:-1]
            sizes = np.diff(set_offsets)
            prefix_lengths = sizes * (denominator - numerator) // denominator + 1
            prefixes = tokens[arrays.concat_ranges(set_starts, prefix_lengths)].astype(
                np.int32
            )
            bits = np.uint64(1) << (tokens & 63)
            is_high = tokens >> 6 & 1
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(text_indices),
                    "line_no": line_nos.astype(np.int32),
                    "digest": np.add.reduceat(tokens, set_starts).view(np.int64),
                    "size": sizes.astype(np.int32),
                    "low_bits": np.bitwise_xor.reduceat(
                        bits * (1 - is_high), set_starts
                    ).view(np.int64),
                    "high_bits": np.bitwise_xor.reduceat(
                        bits * is_high, set_starts
                    ).view(np.int64),
                    "prefix": arrays.lists(
                        arrays.lengths_to_offsets(prefix_lengths), prefixes
                    ),
                }
            )

    key_type = texts.schema["doc"].dataType.simpleString()
    schema = f"doc {key_type}, line_no int, digest bigint, size int, low_bits bigint, high_bits bigint, prefix array<int>"
    return arrays.map_batches(texts, summarise_batches, schema).selectExpr(
        "*", "struct(doc, line_no) AS place"
    )


def filter_candidate_entries(
    entries: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Keep prefix entries that pass all filters against another entry, plus a few false positives.

    The Jaccard threshold is `numerator / denominator`. After sorting by token and size, each entry is compared with
    the following ones only until the length filter fails. False positives are harmless, so all entries are kept for
    a token that exceeds `_MAX_LOOKAHEAD` or may span a chunk boundary.
    """

    def filter_batches(batches: arrays.Batches) -> arrays.Batches:
        for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
            token, size, remaining = (
                chunk[name].to_numpy().astype(np.int64)
                for name in ("token", "size", "rest")
            )
            low_bits, high_bits = (
                chunk[name].to_numpy().view(np.uint64)
                for name in ("low_bits", "high_bits")
            )
            max_size = np.minimum(size * denominator // numerator, 2**31 - 1)
            lookahead = (
                np.searchsorted(token << 32 | size, token << 32 | max_size, "right")
                - np.arange(len(chunk))
                - 1
            )
            keep_mask = np.isin(
                token,
                [token[0], token[-1], *np.unique(token[lookahead > _MAX_LOOKAHEAD])],
            )
            a, offset = np.flatnonzero(~keep_mask), 1
            while len(a := a[lookahead[a] >= offset]):
                b, offset = a + offset, offset + 1
                size_sum = size[a] + size[b]
                hamming_distance = np.bitwise_count(
                    low_bits[a] ^ low_bits[b]
                ) + np.bitwise_count(high_bits[a] ^ high_bits[b])
                max_overlap = np.minimum(
                    np.minimum(remaining[a], remaining[b]),
                    (size_sum - hamming_distance) >> 1,
                )
                is_candidate = (
                    max_overlap * (numerator + denominator) >= size_sum * numerator
                )
                keep_mask[a[is_candidate]] = keep_mask[b[is_candidate]] = True
            yield chunk.filter(keep_mask)

    # A single sort key lets Spark use radix sort.
    keyed = entries.repartition("token").selectExpr(
        "*", "shiftleft(bigint(token), 32) | size AS key"
    )
    return arrays.map_batches(
        keyed.sortWithinPartitions("key").drop("key"),
        filter_batches,
        entries.schema.simpleString(),
    )


def _split_batches(batches: arrays.Batches) -> arrays.Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.slice_texts(batch["text"], _SLICE_BYTES)
    )


def _log_word_frequencies(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Return the corpus-wide log word count of each hash bucket, stored in the high byte of a uint64."""

    def count_words(batches: arrays.Batches) -> arrays.Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in _split_batches(batches):
            data, starts, lengths, _ = arrays.find_words(batch["text"])
            np.add.at(
                counts,
                (arrays.hash_spans(data, starts, lengths) & n_buckets - 1).view(
                    np.int64
                ),
                1,
            )
        pages = [page.tobytes() for page in np.array_split(counts, _COUNT_PAGES)]
        yield pa.record_batch({"page": np.arange(_COUNT_PAGES), "counts": pages})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(counts, np.int64)
                for counts in batch["counts"].to_pylist()
            )
        yield pa.record_batch({"page": batch["page"][:1], "counts": [total.tobytes()]})

    # Tasks emit whole pages of counts, which is far cheaper than shuffling one row per bucket.
    schema = "page bigint, counts binary"
    pages = (
        arrays.map_batches(texts.select("text"), count_words, schema)
        .groupBy("page")
        .applyInArrow(merge_counts, schema)
    )
    counts = np.frombuffer(
        b"".join(page.counts for page in sorted(pages.collect())), np.int64
    )
    return np.minimum(3 * np.log2(counts + 1), 127).astype(np.uint64) << 56


def _hash_words_by_line(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return all word hashes and, for each non-blank line, its offset into them, text index and line number."""
    data, starts, lengths, text_offsets = arrays.find_words(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_offsets = np.union1d(np.searchsorted(starts, newlines), text_offsets)
    text_indices = np.searchsorted(text_offsets, line_offsets[:-1], "right") - 1
    # Account for the space that follows each text in `data`.
    text_byte_offsets = arrays.to_byte_buffers(texts)[1][text_indices] + text_indices
    line_nos = np.searchsorted(newlines, starts[line_offsets[:-1]]) - np.searchsorted(
        newlines, text_byte_offsets
    )
    return (
        arrays.hash_spans(data, starts, lengths),
        line_offsets,
        text_indices,
        line_nos,
    )


def _sorted_sets(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the tokens within each segment, and return them with the new segment offsets."""
    unique_tokens, ranks = np.unique(tokens, return_inverse=True)
    packed_keys = arrays.sorted_distinct(arrays.owners(offsets) << 32 | ranks)
    return unique_tokens[packed_keys & 2**32 - 1], np.searchsorted(
        packed_keys, np.arange(len(offsets)) << 32
    )
