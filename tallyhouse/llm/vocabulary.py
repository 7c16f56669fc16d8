"""Build a vocabulary of any size and tokenize texts with it.

The vocabulary is stored in a distributed table. The most frequent words are broadcast and looked up
within each task. The rest are resolved by a join with one row per distinct word in each chunk of
texts, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.words import (
    CHUNK_BYTES,
    EncodedWords,
    iter_chunks,
    find_sorted,
    hash_strings,
)
from tallyhouse.plans.ordered import number_rows
from tallyhouse.plans.relations import aggregate, union_by_name
from tallyhouse.plans.workspace import materialize, store

# Maximum number of words to broadcast. Each takes eight bytes for its hash and for each other column.
MAX_FREQUENT_WORDS = 2_000_000

# Larger chunks produce fewer partial counts to shuffle.
COUNTING_CHUNK_BYTES = 2 * CHUNK_BYTES

_CHUNK_SCHEMA = (
    "doc_ids array<long>, offsets array<long>, codes array<int>, words array<long>"
)


@dataclass(frozen=True)
class TokenBatch:
    """A batch of texts as one token sequence, with boundary tokens before, between and after them.

    ``figures`` holds the vocabulary columns for each token, and ``offsets`` the boundary positions.
    """

    doc_ids: pa.Array
    offsets: np.ndarray
    figures: dict[str, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of ``size`` rows: a ``token`` id, a ``word`` hash and any extra integer columns.

    Known words are numbered from 1 by descending frequency. Token 0 represents unknown words and
    the last token marks a text boundary; both have a null ``word``.
    """

    table: DataFrame
    size: int

    @classmethod
    def of(cls, documents: DataFrame, min_count: int) -> Vocabulary:
        """Build a vocabulary of the words that occur at least ``min_count`` times in ``text``."""

        def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, COUNTING_CHUNK_BYTES):
                words = EncodedWords.of(chunk["text"])
                counts = np.bincount(words.codes)
                yield pa.record_batch(
                    {"word": hash_strings(words.distinct), "uses": counts}
                )

        partial_counts = select_texts(documents).mapInArrow(
            count_words, "word long, uses long"
        )
        known_words = aggregate(partial_counts, ["word"], "sum(uses) AS uses").filter(
            f"uses >= {min_count}"
        )
        numbered, n_known = number_rows(
            store(known_words.selectExpr("word", "-uses AS rarity")),
            ["rarity", "word"],
            "token",
        )
        special_tokens = documents.sparkSession.range(2, numPartitions=1).selectExpr(
            f"id * {n_known + 1} AS token"
        )
        return cls(union_by_name(numbered.drop("rarity"), special_tokens), n_known + 2)

    def map_tokens(
        self,
        documents: DataFrame,
        func: Callable[[TokenBatch], pa.RecordBatch],
        schema: str,
        max_frequent: int = MAX_FREQUENT_WORDS,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Tokenize all texts and apply ``func`` to each batch.

        ``max_frequent`` affects performance only, not the result.
        """
        value_cols = [name for name in self.table.columns if name != "word"]
        is_frequent = f"(word IS NULL OR token <= {max_frequent})"
        # Nulls sort last, so a lookup miss resolves to the index of the unknown token.
        sort_keys = [("word", "ascending"), ("token", "ascending")]
        frequent_words = self.table.filter(is_frequent).toArrow().sort_by(sort_keys)
        broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
            (
                frequent_words["word"].drop_null().to_numpy(),
                {name: frequent_words[name].to_numpy() for name in value_cols},
            )
        )

        def build_token_batch(
            doc_ids: pa.Array,
            offsets: np.ndarray,
            codes: np.ndarray,
            word_hashes: np.ndarray,
            rare_entries: pa.StructArray | None = None,
        ) -> TokenBatch:
            frequent_hashes, columns = broadcast_vocab.value
            indices = np.append(
                find_sorted_bulk(frequent_hashes, word_hashes), len(frequent_hashes) + 1
            )
            delimited_codes = np.insert(codes, offsets, len(word_hashes))
            token_columns = {}
            for name, column in columns.items():
                word_values = column[indices]
                if rare_entries is not None:
                    word_values[rare_entries.field("code").to_numpy()] = (
                        rare_entries.field(name).to_numpy()
                    )
                token_columns[name] = word_values[delimited_codes]
            return TokenBatch(doc_ids, offsets + np.arange(len(offsets)), token_columns)

        def map_without_join(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _encode_chunks(batches, chunk_bytes):
                yield func(build_token_batch(*chunk))

        def encode_for_join(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent_hashes, _ = broadcast_vocab.value
            for *chunk, word_hashes in _encode_chunks(batches, chunk_bytes):
                rare_codes = np.flatnonzero(
                    find_sorted_bulk(frequent_hashes, word_hashes)
                    == len(frequent_hashes)
                ).astype(np.int32)
                arrays = (*chunk, word_hashes, rare_codes)
                row = [
                    pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
                ]
                yield pa.record_batch(row, [*_CHUNK_SCHEMA.split()[::2], "rare"])

        def map_after_join(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in zip(*batch.columns):
                    doc_ids, *arrays, rare_entries = (field.values for field in row)
                    yield func(
                        build_token_batch(
                            doc_ids,
                            *(array.to_numpy() for array in arrays),
                            rare_entries,
                        )
                    )

        if len(frequent_words) == self.size:
            return select_texts(documents).mapInArrow(map_without_join, schema)
        encoded_chunks = materialize(
            select_texts(documents)
            .mapInArrow(encode_for_join, f"{_CHUNK_SCHEMA}, rare array<int>")
            .selectExpr("*", "monotonically_increasing_id() AS chunk")
        )
        rare_words = encoded_chunks.selectExpr(
            "chunk",
            "inline(transform(rare, code -> struct(code, words[code]))) AS (code, word)",
        )
        entries_by_chunk = aggregate(
            rare_words.join(
                self.table.filter(f"NOT {is_frequent}").hint("merge"), "word"
            ),
            ["chunk"],
            f"collect_list(struct(code, {', '.join(value_cols)})) AS joined",
        )
        joined_chunks = (
            encoded_chunks.drop("rare")
            .join(entries_by_chunk, "chunk", "left")
            .drop("chunk")
        )
        return joined_chunks.mapInArrow(map_after_join, schema)


def find_sorted_bulk(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Run ``find_sorted`` in key order, for better locality on arrays larger than the CPU cache."""
    order = np.argsort(lookup_keys)
    indices = np.empty(len(lookup_keys), np.int64)
    indices[order] = find_sorted(sorted_keys, lookup_keys[order])
    return indices


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple]:
    """Yield the ``_CHUNK_SCHEMA`` columns for each chunk; ``codes`` index its distinct words."""
    for chunk in iter_chunks(batches, chunk_bytes):
        words = EncodedWords.of(chunk["text"])
        yield chunk["doc_id"], words.offsets, words.codes, hash_strings(words.distinct)
