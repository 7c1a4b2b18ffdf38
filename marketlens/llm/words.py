"""Words of many texts at once, for operators that work on Arrow batches.

Texts are cut into words by Arrow and each distinct word of a slice is looked
at once; everything per occurrence is done on arrays of numbers.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 12 << 20  # text worked on at once; a longer text makes a slice of its own

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
# Everything in ASCII but letters and digits parts words.
LETTERS_AND_DIGITS = LOWER_ASCII.copy()
LETTERS_AND_DIGITS[[i for i in range(128) if not chr(i).isalnum()]] = 32


def release_memory() -> None:
    """Give freed memory back to the system: Spark reuses Python workers, which otherwise keep it for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``most`` bytes of text; memory is released after the last one."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, stop - at)
            at = stop
    release_memory()


def plain(texts: pa.Array) -> pa.Array:
    """The texts as a large string array of its own, starting at offset 0; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    return pa.concat_arrays([texts, pa.array([], pa.large_string())]) if texts.offset else texts


def mapped(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Replace every byte by its entry in ``table``."""
    texts = plain(texts)
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(table[np.frombuffer(data, np.uint8)]))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: ``(offsets, codes, distinct words)``.

    Words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """
    lists = pc.ascii_split_whitespace(plain(texts))
    flat = lists.flatten().dictionary_encode()
    codes, distinct = flat.indices.to_numpy(zero_copy_only=False), flat.dictionary
    offsets = np.asarray(lists.offsets).astype(np.int64)
    offsets -= offsets[0]
    blank = pc.index(distinct, "").as_py()
    if blank >= 0:
        real = codes != blank
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return offsets, codes, distinct


def hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit number for each ordered pair."""
    x = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def grams(offsets: np.ndarray, words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` words in a row within a text: ``(offsets, hashes)``."""
    n = np.diff(offsets)
    rows = np.maximum(n - k + 1, 0)
    if len(words) < k:
        return np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64)
    every = words[: len(words) - k + 1]
    for i in range(1, k):
        every = mix(every, words[i : len(words) - k + 1 + i])
    starts = np.concatenate([[0], np.cumsum(rows)])
    at = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], rows)
    return starts, every[at]
