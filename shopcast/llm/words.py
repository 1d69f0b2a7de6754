"""Hashing the words of whole Arrow text batches with NumPy.

Words are runs of bytes of one class, so a batch is cut and hashed with array operations
and no per-word Python. Hashes are 64-bit and the same in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: A-Z as a-z, every other byte as itself.
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[65:91] += 32
EVERY_BYTE = np.arange(256, dtype=np.uint8)

#: Words between blanks: every byte but the space and the control characters 9 to 13.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, *range(9, 14)]] = False

#: Words of ASCII letters and digits and of every non-ASCII character.
LETTERS_AND_DIGITS = np.ones(256, dtype=bool)
LETTERS_AND_DIGITS[:128] = [chr(b).isalnum() for b in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int) -> np.ndarray:
    """n fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE_VALUES = multipliers(256, seed=1)


class Words(NamedTuple):
    """The words of some texts: text i has words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word, counted over all texts
    ends: np.ndarray
    offsets: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about max_bytes of text, or one longer text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text begins; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, text_offsets: np.ndarray, word_bytes: np.ndarray, fold: np.ndarray = FOLD_CASE) -> Words:
    """Find the runs of `word_bytes` in each text and hash them, each byte read as `fold` says."""
    inside = word_bytes[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[text_offsets] = True  # a text's first byte never continues the text before
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    offsets = np.searchsorted(starts, text_offsets)
    if not len(starts):
        return Words(np.empty(0, dtype=np.uint64), starts, ends, offsets)
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    place = np.arange(at[-1] + lengths[-1]) - np.repeat(at, lengths)
    values = _BYTE_VALUES[fold[data[inside]]]
    values *= multipliers(int(lengths.max()), seed=2)[place]
    return Words(mix(np.add.reduceat(values, at) + lengths.astype(np.uint64)), starts, ends, offsets)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct hashes of `size` words in a row, and where each set begins.

    A text with fewer words has one shingle, its whole word sequence; without words it has none.
    """
    n_words = np.diff(words.offsets)
    factor = multipliers(size, seed=3)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], n_words)
    left = np.repeat(n_words, n_words) - place
    total = np.zeros(len(words.hashes), dtype=np.uint64)
    for j in range(size):
        total += np.where(left > j, padded[j : j + len(total)] * factor[j], np.uint64(0))
    keep = (left >= size) | (place == 0)
    hashes = mix(total + np.minimum(left, size).astype(np.uint64))[keep]
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
    return (
        np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64),
        np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64),
    )
