"""Encode batches of texts as token ids using the `tokenizers` library."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from farelens.llm import arrays

_CHUNKS_PER_CALL = 64
_CALL_BYTES = 32 << 10
_CACHE_BYTES = 32 << 20
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# Includes the UTF-8 lead bytes of all non-ASCII whitespace characters.
_MAY_START_SPACE = np.array(
    [byte <= 32 or byte in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class TextEncoder:
    """Produces the same ids as tokenizing each full text, without special tokens, padding or truncation.

    A plain byte-level tokenizer always splits before a word's leading space, and between a letter and a comma
    or period. For these tokenizers, texts are split at those boundaries and only uncached chunks are encoded,
    which is several times faster. All other tokenizers receive the texts unchanged.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._token_bytes = None
        if _is_plain_byte_level(self._tokenizer):
            self._token_bytes = np.zeros(self.id_limit, np.int64)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = arrays.to_byte_buffers(texts)
        spaces = np.flatnonzero(data[:-1] == 32)
        punctuation = (
            np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        )
        split_points = np.concatenate(
            [
                spaces[~_MAY_START_SPACE[data[spaces + 1]]],
                punctuation[_IS_ALPHANUMERIC[data[punctuation - 1]]],
            ]
        )
        chunks, chunk_ids, text_offsets = arrays.deduplicate_chunks(
            data, offsets, split_points
        )
        cache_indices = self._remember(chunks)
        return arrays.reassemble_chunks(
            self._known_ids.take(cache_indices), chunk_ids, text_offsets
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Cache new chunks and return each chunk's cache index. A full cache evicts its newer, hence rarer, half."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            n_retained = len(self._known) // 2
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[
            pc.index_in(self._known, chunks).fill_null(len(chunks)).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, chunks.take(misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(chunks.take(misses))]
        )
        return cache_indices[:-1]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in runs and split the ids by token length. A word-initial chunk can safely follow any chunk."""
        data, offsets = arrays.to_byte_buffers(chunks)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        starts_word = (
            (np.diff(offsets) > 1)
            & (data[starts] == 32)
            & ~_MAY_START_SPACE[second_bytes]
        )
        starts_word[::_CHUNKS_PER_CALL] = False
        runs = arrays.from_byte_buffers(
            data, np.append(starts[~starts_word], len(data))
        )
        ids = self._encode_whole(runs.cast(pa.large_string())).values.to_numpy()
        return arrays.lists(
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
            ids,
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        lengths, id_batches = [], [np.zeros(0, np.uint32)]
        for part in arrays.slice_texts(texts, _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[part].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            lengths += map(len, ids)
            id_batches.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        return arrays.lists(
            arrays.lengths_to_offsets(lengths), np.concatenate(id_batches)
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer = json.loads(tokenizer.pre_tokenizer.__getstate__())
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        (
            pre_tokenizer["type"],
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and all(
            tokenizer.token_to_id(char) is not None
            for char in tokenizer.pre_tokenizer.alphabet()
        )
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.isascii() and not set(token.content) & set(" ,.")
            for token in added_tokens
        )
    )
