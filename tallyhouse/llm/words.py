"""Vectorized tokenization of text batches into flat NumPy arrays, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are about 20x the size of the text, so tasks process it in chunks.
CHUNK_BYTES = 2 << 20


def iter_chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of about ``chunk_bytes`` each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings))
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in ``sorted_values``, or ``len(sorted_values)`` if not found."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(
        sorted_values.take(indices, mode="clip") == targets, indices, len(sorted_values)
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``. The words of text ``j``
    start at ``offsets[j]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase A-Z, split on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), row_indices, offsets)
