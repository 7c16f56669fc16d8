"""Vectorized shingling and min-max hash signatures.

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations needed.
Because the two are sampled without replacement, the unbiased estimator also has lower variance
(Ji et al., ICDM 2013).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.llm.words import EncodedWords, iter_chunks, hash_strings

# The odd integer nearest to 2**64 / golden ratio, a common multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinMaxHash:
    """LSH signatures of ``bands * band_rows`` values, computed from half as many permutations.

    With the defaults, the false negative rate is 1 in 130,000 at similarity 0.8 and 1 in 600
    million at 0.85. A pair with similarity 0.3 has a 1 in 240 chance of colliding in any band.
    """

    shingle_words: int = 5
    bands: int = 64
    band_rows: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1 or self.bands % 2:
            raise ValueError("all sizes must be positive, and the number of bands even")

    def sign(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_shingles``, a 128-bit set ``digest`` and LSH ``buckets``."""

        def sign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                shingles, offsets = self.shingle_sets(chunk["text"])
                digests = [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ]
                buckets = self._buckets(self.signatures(shingles, offsets)).ravel()
                yield _replace_text(
                    chunk,
                    n_shingles=pa.array(np.diff(offsets)),
                    digest=pa.array(digests, pa.binary()),
                    buckets=pa.ListArray.from_arrays(
                        np.arange(len(offsets)) * self.bands, buckets
                    ),
                )

        return df.mapInArrow(
            sign_batches,
            _schema(df, "n_shingles long, digest binary, buckets array<long>"),
        )

    def shingle(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its full set of hashed ``shingles``."""

        def shingle_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                shingles, offsets = self.shingle_sets(chunk["text"])
                yield _replace_text(
                    chunk, shingles=pa.ListArray.from_arrays(offsets, shingles)
                )

        return df.mapInArrow(shingle_batches, _schema(df, "shingles array<long>"))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets."""
        words = EncodedWords.of(texts)
        word_hashes = hash_strings(words.distinct).view(np.uint64)[words.codes]
        positions = np.arange(len(word_hashes))
        remaining = words.offsets[words.rows + 1] - positions
        hashes = word_hashes
        for step in range(1, self.shingle_words):
            hashes = np.where(
                remaining > step,
                _mix_hashes(hashes) + np.roll(word_hashes, -step),
                hashes,
            )
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            last_start = max(end - self.shingle_words, min(start, end - 1))
            ordered = np.sort(hashes[start : last_start + 1].view(np.int64))
            sets.append(
                np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            )
        return np.concatenate(sets), np.cumsum([0, *map(len, sets)])

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's per-permutation minima followed by its maxima, or zeros if empty."""
        permutation_count = self.bands * self.band_rows // 2
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        hashes = (_mix_hashes(shingles.view(np.uint64)) >> np.uint64(32)).astype(
            np.uint32
        )
        permuted = np.empty_like(hashes)
        extrema = np.zeros((2, permutation_count, len(offsets) - 1), np.uint32)
        for i in range(permutation_count):
            odd_factor = xxhash.xxh32_intdigest(i.to_bytes(4, "little"), self.seed) | 1
            np.multiply(hashes, np.uint32(odd_factor), out=permuted)
            extrema[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * permutation_count, -1).T

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to an LSH bucket. A permutation's min and max fall in different bands."""
        banded = signatures.reshape(-1, self.bands, self.band_rows)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = _mix_hashes(buckets) + banded[:, :, row]
        return buckets.view(np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER


def _schema(df: DataFrame, new_columns_ddl: str) -> StructType:
    return StructType([*df.drop("text").schema, *StructType.fromDDL(new_columns_ddl)])


def _replace_text(chunk: pa.RecordBatch, **new_columns: pa.Array) -> pa.RecordBatch:
    passthrough_columns = {
        name: chunk[name] for name in chunk.schema.names if name != "text"
    }
    return pa.record_batch(passthrough_columns | new_columns)
