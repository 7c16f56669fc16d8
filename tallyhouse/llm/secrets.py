"""Credential detection and redaction, with all rules compiled into one automaton.

A single reverse pass over the bytes finds the start of every match, at a cost independent of the
number of rules. Only the matches are rescanned, to find their boundaries. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.automaton import BARRIER, Automaton
from tallyhouse.llm.corpus import limit_arrow_batch_size
from tallyhouse.llm.words import to_utf8_bytes, iter_chunk_bounds

_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches the regexes ``lead`` and ``secret``, followed by the literal ``trail``.

    Each rule's matches are leftmost-longest and non-overlapping. Matches whose secret is shorter
    than ``min_length`` bytes are then dropped. Prefer ``min_length`` to a counted quantifier, which
    multiplies the automaton's states. Redaction preserves ``lead`` and ``trail``.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    trail: str = ""
    ignore_case: bool = False

    @property
    def pattern(self) -> re.Pattern:
        """The compiled regex for the full match."""
        return self._compiled(
            f"(?:{self.lead})(?:{self.secret}){re.escape(self.trail)}"
        )

    @property
    def lead_pattern(self) -> re.Pattern:
        """The compiled regex for the prefix before the secret."""
        return self._compiled(self.lead)

    def _compiled(self, pattern: str) -> re.Pattern:
        return re.compile(
            pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0)
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_\w+", min_length=40),
    SecretRule("gitlab", r"glpat-[\w-]+", min_length=26),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("google", r"AIza[\w-]+", min_length=39),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=32),
    SecretRule(
        "bearer",
        r"[\w+/.~=-]+",
        16,
        lead=r"authorization:\x20*bearer\x20+",
        ignore_case=True,
    ),
    SecretRule(
        "url_password", r"[\w%!$&*+,;=.~-]+", 3, lead=r"://[\w%.~-]*:", trail="@"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\r\n]+[A-Za-z0-9+/=]+)+"
        r"(\s*-----END [A-Z ]*PRIVATE KEY-----)?",
        min_length=64,
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``: ``(kind, start, end)`` spans ordered by start, then rule.

    Offsets are zero-based and in code points, with an exclusive end. Spans from different rules may
    overlap. A null or empty text has no spans. Each row is scanned independently and in full,
    regardless of its id or length.
    """
    spans = _scan(documents, rules, _to_code_point_spans, _SPANS_SCHEMA)
    return documents.select("doc_id", coalesce(spans, array()).alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, preserving all rows and columns.

    Overlapping secrets share one placeholder. Texts without secrets, including null and empty
    ones, are unchanged.
    """

    def redact_text(text: bytes, matches: list[SecretMatch]) -> str:
        clean_parts, cursor = [], 0
        for start, end in sorted(
            (match.secret_start, match.secret_end) for match in matches
        ):
            if start >= cursor:
                clean_parts.append(text[cursor:start].decode())
            cursor = max(cursor, end)
        return placeholder.join([*clean_parts, text[cursor:].decode()])

    redacted = _scan(documents, rules, redact_text, "string")
    return documents.withColumn("text", coalesce(redacted, "text"))


class SecretMatch(NamedTuple):
    """Byte offsets of a match and its secret within one text."""

    kind: str
    start: int
    secret_start: int
    secret_end: int
    end: int


class SecretScanner:
    """Scans texts using rules compiled into transition tables of a few tens of kilobytes."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = tuple(rules)
        self._starts = Automaton.finding_starts([rule.pattern for rule in rules])
        self._wholes = [Automaton.matching([rule.pattern]) for rule in rules]
        self._leads = [Automaton.matching([rule.lead_pattern]) for rule in rules]

    def scan(self, texts: Sequence[bytes]) -> dict[int, list[SecretMatch]]:
        """Return matches in rule order, keyed by text index. Texts without matches are omitted."""
        data = BARRIER.join(texts)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        states = self._starts.states_along(np.frombuffer(data, np.uint8)[::-1])[::-1]
        starts = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        rule_mask = self._starts.accepts[states[starts]]
        matches = defaultdict(list)
        for rule_index, rule in enumerate(self._rules):
            for offsets in self._measure(
                rule_index, data, starts[rule_mask[:, rule_index]]
            ):
                text_index = int(text_offsets.searchsorted(offsets[0], "right")) - 1
                matches[text_index].append(
                    SecretMatch(
                        rule.kind, *(offsets - text_offsets[text_index]).tolist()
                    )
                )
        return matches

    def _measure(
        self, rule_index: int, data: bytes, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        rule, cursor = self._rules[rule_index], 0
        while (next_index := starts.searchsorted(cursor)) < len(starts):
            start = int(starts[next_index])
            end = self._wholes[rule_index].longest_match(data, start)
            secret_span = self._leads[rule_index].longest_match(data, start), end - len(
                rule.trail
            )
            if secret_span[1] - secret_span[0] >= rule.min_length:
                yield np.array([start, *secret_span, end])
            cursor = max(end, start + 1)


def _scan(
    documents: DataFrame,
    rules: Sequence[SecretRule],
    build_result: Callable,
    result_type: str,
) -> Column:
    """Return a column of ``build_result(text, matches)``, or null for texts without matches."""
    limit_arrow_batch_size(documents.sparkSession)
    scanner = SecretScanner(rules)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def scan_for_secrets(column: pa.Array) -> pa.Array:
        results = [None] * len(column)
        for start, end in iter_chunk_bounds(column):
            texts = to_utf8_bytes(column[start:end])
            for index, matches in scanner.scan(texts).items():
                results[start + index] = build_result(texts[index], matches)
        return pa.array(results, arrow_type)

    return scan_for_secrets(expr("make_valid_utf8(coalesce(text, ''))"))


def _to_code_point_spans(
    text: bytes, matches: list[SecretMatch]
) -> list[tuple[str, int, int]]:
    code_point_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        (match.kind, *code_point_starts.searchsorted([match.start, match.end]).tolist())
        for match in sorted(matches, key=lambda match: match.start)
    ]
