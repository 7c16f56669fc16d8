"""Test bin packing against a naive first-fit reference and sequences with an exact round trip."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    PackingConfig,
    first_fit_decreasing,
    pack_documents,
    explode_sequence_pieces,
)
from tallyhouse.llm.recipe import get_tokenizer_path
from tallyhouse.llm.tokens import TOKEN_DTYPE, Encoder
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text
from tests.support.tables import to_multiset, collect_records


def encode_token_ids(texts, path=None) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path or get_tokenizer_path())
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bins = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        candidate_bins = [
            items for items in bins if sum(lengths[n] for n in [*items, item]) <= 20
        ]
        if candidate_bins:
            candidate_bins[0].append(item)
        else:
            bins.append([item])
    assert first_fit_decreasing(lengths, 20) == bins


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(7)
    fragments = [
        *"     \n\t\r\x1c\x85\xa0 　é😀«<1.",
        "'s",
        "'",
        "the",
        "ll",
        "ж",
        "ª",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)]
    encoder = Encoder(path)
    assert encoder.encode(pa.array(texts)) == encode_token_ids(texts, path)
    assert encoder.encode(pa.array(texts)[70:90]) == encode_token_ids(
        texts[70:90], path
    )
    assert encoder.encode(pa.array(["", ""])) == [b"", b""]


def test_packing_is_deterministic_and_includes_each_token_once(spark):
    rows = (
        [(n, generate_text(n, n % 50)) for n in range(300)]
        + make_edge_case_rows()
        + [(7, "a flood")] * 900
    )
    documents = make_corpus(spark, rows)
    config = PackingConfig(capacity=64, end_id=9, pad_id=5, group_bytes=20_000)
    sequences = pack_documents(documents, get_tokenizer_path(), config)
    expected = Counter()
    for row, ids in zip(rows, encode_token_ids(row[1] for row in rows)):
        ids += (9).to_bytes(4, "little")
        for start in range(0, len(ids), 256):
            expected[row[0], start // 4, len(ids) // 4, ids[start : start + 256]] += 1
    assert (
        to_multiset(
            explode_sequence_pieces(sequences),
            "doc_id",
            "start",
            "doc_tokens",
            "token_ids",
        )
        == expected
    )

    packed = collect_records(sequences)
    assert set(to_multiset(packed, "sequence_id").values()) == {1}
    for sequence in packed:
        ends = np.cumsum(
            [0, *(piece["length"] for piece in sequence["pieces"])]
        ).tolist()
        assert ends == [
            *(piece["offset"] for piece in sequence["pieces"]),
            sequence["n_tokens"],
        ]
        padding = np.frombuffer(sequence["token_ids"], TOKEN_DTYPE)[ends[-1] :].tolist()
        assert padding == ([] if ends[-1].bit_count() == 1 else [5] * (64 - ends[-1]))
    repacked = pack_documents(documents.repartition(5), get_tokenizer_path(), config)
    assert to_multiset(repacked) == to_multiset(packed)
    assert (
        collect_records(pack_documents(make_corpus(spark, []), get_tokenizer_path()))
        == []
    )


def test_query_packs_all_documents_with_little_padding(
    spark, sample_corpus, sample_texts
):
    expected_ids = {
        n: ids + bytes(4)
        for n, ids in zip(sample_texts, encode_token_ids(sample_texts.values()))
    }
    actual_ids = defaultdict(bytes)
    sequence_lengths = Counter()
    pieces = collect_records(queries.packed_pieces(spark, sample_corpus))
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = expected_ids[piece["doc_id"]][4 * piece["start"] :][: 4 * piece["length"]]
        assert piece["ids_crc32"] == crc32(ids)
        actual_ids[piece["doc_id"]] += ids
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert actual_ids == expected_ids
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
