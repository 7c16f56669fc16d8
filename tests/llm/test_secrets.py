"""Test the secret-scanning automaton against Python regexes. All credentials are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.automaton import Automaton
from tallyhouse.llm.secrets import BASE_RULES, RULES, find_secrets, redact_secrets
from tests.llm.support import make_corpus, make_edge_case_rows
from tests.support.tables import (
    to_multiset,
    collect_by_key,
    get_physical_plan,
    collect_records,
)

_BASE_RULES = (
    (
        "assign",
        r"""(?ia:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)

REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "[bc]", "[^a]", r"\x63"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {,2} {2,}".split())
        ),
    ),
    max_leaves=5,
)


def reference_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in _BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, derandomize=True)
@given(st.lists(REGEX_STRATEGY, min_size=1, max_size=3), st.text("abc", max_size=7))
def test_automata_match_brute_force_substring_search(sources, text):
    patterns = list(map(re.compile, sources))
    data = text.encode()
    start_finder = Automaton.finding_starts(patterns)
    is_match_start = start_finder.accepts[
        start_finder.states_along(np.frombuffer(data, np.uint8)[::-1])[::-1]
    ]
    for pattern_index, pattern in enumerate(patterns):
        matcher = Automaton.matching([pattern])
        for start in range(len(text)):
            ends = [
                end for end in range(start, 8) if pattern.fullmatch(text[start:end])
            ]
            assert is_match_start[start, pattern_index] == bool(ends)
            assert matcher.longest_match(data, start) == min(
                max([start, *ends]), len(text)
            )


def test_equivalent_patterns_minimize_to_same_state_count():
    for source in ("(a|b)*abb", "[ab]*(aabb|babb)|abb"):
        assert len(Automaton.matching([re.compile(source)]).transitions) == 5
    assert (
        len(Automaton.finding_starts([rule.pattern for rule in RULES]).transitions)
        < 2000
    )


@pytest.mark.parametrize("source", ["^a", r"a\b", "a+?", "(?=a)b", r"(a)\1", "é"])
def test_rejects_unsupported_regex_features(source):
    with pytest.raises(ValueError, match="cannot be compiled"):
        Automaton.matching([re.compile(source)])


def test_spans_match_regex_reference(spark):
    rng = random.Random(2)
    fragments = [*"=:'\"  é😀\n", "token", "PassWord", "apiKey", "ſecret", "AKIA"]
    fragments += ["ABCD1234", "0123abcd"] * 3
    rows = [(n, "".join(rng.choices(fragments, k=300))) for n in range(300)]
    rows += make_edge_case_rows() + [
        (1001, "token=token = abcdefgh"),
        (1002, "a" * 23),
        (1003, "é" + "a" * 300_000),
        (1004, f"token{' ' * 5000}={' ' * 5000}abcdef"),
    ]
    secrets_df = find_secrets(make_corpus(spark, rows), BASE_RULES)
    spans = Counter(
        (row["doc_id"], *(tuple(secret.values()) for secret in row["secrets"]))
        for row in collect_records(secrets_df)
    )
    assert spans == Counter((row[0], *reference_base_spans(row[1])) for row in rows)
    assert {span[0] for row in spans for span in row[1:]} == {"assign", "access", "hex"}


def test_each_secret_format_is_detected_and_fully_redacted(spark):
    private_key = f"-----BEGIN RSA PRIVATE KEY-----\n{'X' * 64}\nXX==\n-----END RSA PRIVATE KEY-----"
    fake_secrets = {
        "assign": ("token = '{}'", "0" * 30),
        "github": ("{}", "ghp_" + "x" * 36),
        "gitlab": ("{}", "glpat-" + "x" * 20),
        "slack": ("{}", "xoxb-" + "x" * 20),
        "google": ("{}", "AIza" + "x" * 35),
        "stripe": ("{}", "sk_test_" + "x" * 24),
        "jwt": ("{}", "eyJxxxxxxxxx.eyJxxxxxxxxx.xxxxxxxxx"),
        "bearer": ("Authorization: Bearer {}", "x" * 16),
        "url_password": ("db://me:{}@host.example", "xxxx"),
        "private_key": ("{}", private_key),
    }

    def render_texts(placeholder=None):
        return {
            doc_id: f"ü {template.format(placeholder or secret)} after"
            for doc_id, (template, secret) in enumerate(fake_secrets.values())
        }

    documents = make_corpus(spark, render_texts().items())
    first_kinds = find_secrets(documents).selectExpr(
        "doc_id", "secrets[0].kind AS kind"
    )
    assert collect_by_key(first_kinds, "doc_id", "kind") == dict(
        enumerate(fake_secrets)
    )
    redacted = redact_secrets(documents)
    assert collect_by_key(redacted, "doc_id", "text") == render_texts("[REDACTED]")
    assert to_multiset(find_secrets(redacted), "secrets") == {
        ("[]",): len(fake_secrets)
    }


def test_redaction_preserves_clean_and_edge_case_rows(spark):
    documents = make_corpus(spark, make_edge_case_rows())
    assert to_multiset(redact_secrets(documents)) == to_multiset(documents)
    empty_df = make_corpus(spark, [])
    assert (
        collect_records(redact_secrets(empty_df))
        == collect_records(find_secrets(empty_df))
        == []
    )


def test_query_hashes_base_spans_without_shuffle(spark, sample_corpus, sample_texts):
    spans_df = queries.secret_spans(spark, sample_corpus)
    assert (
        "Exchange" not in get_physical_plan(spans_df)
        and get_physical_plan(spans_df).count("scan_for_secrets") == 1
    )
    expected = {}
    for doc_id, text in sample_texts.items():
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_base_spans(text)
        )
        counts = (serialized_spans.count(kind) for kind, _, _ in _BASE_RULES)
        expected[doc_id] = (*counts, sha256(serialized_spans.encode()).hexdigest())
    assert (
        collect_by_key(
            spans_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )
