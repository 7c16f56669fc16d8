"""Encode texts as little-endian uint32 token ids using a ``tokenizers`` file."""

import json
import struct
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.words import to_utf8_bytes

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHED_PART_LENGTH = 40

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Produces the same ids as the tokenizer, without added special tokens, truncation or padding.

    A plain byte-level tokenizer never merges across the space before a word, or between a letter
    and a following ASCII non-letter. For such tokenizers, texts are split into parts at these
    boundaries and the ids of common parts are cached, which is several times faster.
    """

    def __init__(self, tokenizer_path: str) -> None:
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self._by_parts = _is_plain_byte_level(config)
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}

        # Never split inside or next to a special token.
        special_bytes = list(
            "".join(token["content"] for token in config["added_tokens"]).encode()
        )
        all_bytes = np.arange(256)
        self._is_letter = np.isin(all_bytes, list(ascii_letters.encode()))
        self._is_sign = (
            (all_bytes < 0x80) & ~self._is_letter & ~np.isin(all_bytes, special_bytes)
        )
        special_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._begins_word = ~np.isin(
            all_bytes, [*_WHITESPACE_LEAD_BYTES, *special_lead_bytes]
        )

        # The model maps printable bytes to themselves and the rest to code points from U+0100 up.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        self._spelling = {byte: 0x100 + index for index, byte in enumerate(unprintable)}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must not be null."""
        if not self._by_parts:
            return list(map(self._tokenize, to_utf8_bytes(texts)))
        data, offsets = _flatten_strings(texts)
        split_points = self._cuts(data, offsets)
        parts = pa.Array.from_buffers(
            pa.large_binary(),
            len(split_points) - 1,
            [None, pa.py_buffer(split_points), pa.py_buffer(data)],
        ).dictionary_encode()
        get_cached = self._remembered.get
        part_ids = [
            get_cached(part) or self._learn(part)
            for part in to_utf8_bytes(parts.dictionary)
        ]
        ids, id_offsets = _flatten_strings(
            pa.array(part_ids, pa.large_binary()).take(parts.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(id_offsets[split_points.searchsorted(offsets)])
        ]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._is_sign.take(data[1:-1])) + 1
        before_word = (data[candidates] == ord(" ")) & self._begins_word[
            data[candidates + 1]
        ]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates[before_word | self._is_letter[data[candidates - 1]]]] = (
            is_split[offsets]
        ) = True
        return np.flatnonzero(is_split)

    def _learn(self, part: bytes) -> bytes:
        if len(part) > _MAX_CACHED_PART_LENGTH:
            return self._tokenize(part)
        word = part.decode().removeprefix(" ")
        # Skip pre-tokenization when all characters are letters in every Unicode version.
        if word.isalpha() and (word.isascii() or max(word) < "\u0500"):
            byte_level_text = part.decode("latin-1").translate(self._spelling)
            ids = _pack_ids(
                [token.id for token in self._tokenizer.model.tokenize(byte_level_text)]
            )
        else:
            ids = self._tokenize(part)
        if len(self._remembered) < _MAX_CACHE_ENTRIES:
            self._remembered[part] = ids
        return ids

    def _tokenize(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    compact = pa.concat_arrays([strings]).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = compact.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(compact) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets
