"""Tokenize Arrow string arrays into hashed words and n-grams, without a Python loop over the words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from linehouse.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64, concat_ranges
from linehouse.llm.memory import release_memory

# Lookup tables marking which byte values can be part of a word.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class RaggedHashes(NamedTuple):
    """A ragged array of hashes, where ``values[bounds[i]:bounds[i + 1]]`` belongs to text ``i``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 1024
) -> Iterator[slice]:
    """Slice a batch to keep intermediate arrays small. A text larger than ``max_bytes`` gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of the text and any other columns. Null texts become empty."""

    def apply_in_slices(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
        columns = (texts.fill_null(""), *other_columns)
        results = [
            func(*(column[batch_slice] for column in columns))
            for batch_slice in iter_batch_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(results)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the bytes and the text offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def hash_words(texts: pa.Array, word_bytes: bytes) -> RaggedHashes:
    """Return a 64-bit hash of each word, defined as a maximal run of bytes allowed by ``word_bytes``."""
    data, offsets = to_utf8_buffer(texts)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).view(np.uint64)
        return mix64(
            (uint64_windows[positions] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return RaggedHashes(hashes, np.searchsorted(starts, offsets))


def hash_ngrams(words: RaggedHashes, n: int) -> RaggedHashes:
    """Hash every word n-gram. A text with at least one word but fewer than ``n`` yields a single n-gram."""
    padded_offsets = sizes_to_offsets(words.sizes + n - 1)
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.sizes)] = words.values
    rolling_hashes = padded[:-n].copy()
    for shift in range(1, n):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - n]
    counts = np.maximum(words.sizes - n + 1, words.sizes > 0)
    return RaggedHashes(
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]),
        sizes_to_offsets(counts),
    )
