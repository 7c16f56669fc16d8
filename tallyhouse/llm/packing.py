"""Pack documents into training sequences using first-fit decreasing bin packing.

A seeded hash partitions the documents into groups of roughly equal size, regardless of source. This
is the only shuffle. Each group is tokenized and packed independently, so task memory does not grow
with the corpus and task retries are deterministic.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import broadcast_model, select_texts
from tallyhouse.llm.tokens import TOKEN_DTYPE, Encoder
from tallyhouse.llm.words import iter_chunks

_SEQUENCES_PER_BATCH = 256
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary,"
    " pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens, with ``end_id`` after each document.

    Larger groups need less padding: well under one percent with a few thousand documents per group.
    """

    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0
    group_bytes: int = 8 << 20
    seed: int = 0


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    ``token_ids`` holds little-endian uint32 IDs, padded to capacity unless the token count is a
    power of two. Each piece covers ``length`` tokens of ``doc_id`` beginning at ``start``, and is
    stored at ``offset`` in the sequence. Only documents longer than the capacity are split, into
    full sequences plus a remainder.

    The tokenizer file is read on the driver. Null or empty text produces only the EOS token
    (``end_id``). Duplicate rows and rows with null IDs are all packed. Ties are broken by hash, so
    the output is deterministic.
    """
    encoder = broadcast_model(documents.sparkSession, Encoder(tokenizer_path))
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Document]:
        eos_bytes = np.array(config.end_id, TOKEN_DTYPE).tobytes()
        for chunk in iter_chunks(batches):
            ids_with_eos = (
                ids + eos_bytes for ids in encoder.value.encode(chunk["text"])
            )
            columns = (
                chunk[name].to_pylist() for name in ("group", "weight", "doc_id")
            )
            yield from map(_Document, *columns, ids_with_eos)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, group_docs in groupby(
            tokenize_batches(batches), attrgetter("group")
        ):
            sequence_ids = count(group_id << 32)
            for run in _split_group(group_docs, 2 * config.group_bytes):
                sequences = _build_sequences(run, sequence_ids, config)
                while batch_rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    # Add a fixed per-row overhead so that even a group of empty texts has a bounded row count.
    texts = select_texts(documents).selectExpr("*", "octet_length(text) + 64 AS weight")
    total_bytes = texts.selectExpr("sum(weight)").first()[0] or 1
    group_count = math.ceil(total_bytes / config.group_bytes)
    hash_sql = f"xxhash64({config.seed}L, doc_id, text)"
    return (
        texts.selectExpr(
            "*", f"{hash_sql} AS draw", f"int(pmod({hash_sql}, {group_count})) AS group"
        )
        .repartitionById(group_count, "group")
        .sortWithinPartitions("group", "draw", "doc_id")
        .mapInArrow(pack_batches, schema)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``token_ids``."""
    itemsize = TOKEN_DTYPE.itemsize
    return sequences.selectExpr(
        "inline(pieces)", "sequence_id", "token_ids"
    ).selectExpr(
        "* EXCEPT (token_ids)",
        f"substring(token_ids, int({itemsize} * offset + 1), int({itemsize} * length)) AS token_ids",
    )


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Place items, longest first, in the first bin that fits and return each bin's item indexes.

    A tournament tree tracks the maximum free space in each subtree, so finding a bin is O(log n).
    """
    leaf_count = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * leaf_count)
    bins = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        node = 1
        while node < leaf_count:
            node = 2 * node + (free_space[2 * node] < lengths[item])
        bins[node].append(item)
        free_space[node] -= lengths[item]
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return list(bins.values())


class _Document(NamedTuple):
    group: int
    weight: int
    doc_id: int | None
    ids: bytes


def _split_group(
    documents: Iterable[_Document], byte_limit: int
) -> Iterator[list[_Document]]:
    """Split a group into size-bounded chunks. Only heavy row duplication produces more than one."""
    chunk, chunk_bytes = [], 0
    for document in documents:
        if chunk_bytes > byte_limit:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(document)
        chunk_bytes += document.weight
    yield chunk


def _build_sequences(
    run: list[_Document], sequence_ids: Iterator[int], config: PackingConfig
) -> Iterator[dict]:
    pieces, piece_tokens = [], []
    for document in run:
        ids = np.frombuffer(document.ids, TOKEN_DTYPE)
        for start in range(0, len(ids), config.capacity):
            piece_tokens.append(ids[start : start + config.capacity])
            pieces.append((document.doc_id, start, len(piece_tokens[-1]), len(ids)))
    for piece_indexes in first_fit_decreasing(
        list(map(len, piece_tokens)), config.capacity
    ):
        ids = np.full(config.capacity, config.pad_id, TOKEN_DTYPE)
        packed_pieces, n_tokens = [], 0
        for i in piece_indexes:
            packed_pieces.append((*pieces[i], n_tokens))
            ids[n_tokens : n_tokens + len(piece_tokens[i])] = piece_tokens[i]
            n_tokens += len(piece_tokens[i])
        output_ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
        yield {
            "sequence_id": next(sequence_ids),
            "n_tokens": n_tokens,
            "token_ids": output_ids.tobytes(),
            "pieces": packed_pieces,
        }
