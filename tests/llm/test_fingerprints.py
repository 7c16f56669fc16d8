"""Test diffs decoded from fingerprints against exact set differences."""

import re

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.fingerprints import (
    add_fingerprint,
    compare_corpora,
    compare_fingerprints,
    compare_versions,
)
from tallyhouse.plans import relations
from tests.llm.support import make_corpus, make_edge_case_rows, with_clashing_columns
from tests.support.tables import collect_by_key, get_physical_plan, collect_records


def make_lines(start: int, end: int) -> str:
    return "\n".join(f"Paragraph {i} ü" for i in range(start, end))


def make_versions_df(spark, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    return with_clashing_columns(
        spark.createDataFrame(rows, "id int, old string, new string")
    )


def expected_diff(old: str | None, new: str | None) -> dict:
    old_hashes, new_hashes = (
        {
            (xxh64_intdigest(line.strip().encode(), seed=42) + 2**63) % 2**64 - 2**63
            for line in (text or "").split("\n")
            if line.strip()
        }
        for text in (old, new)
    )
    return dict(
        decoded=True,
        removed=sorted(old_hashes - new_hashes),
        added=sorted(new_hashes - old_hashes),
        likeness=(
            len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
            if old_hashes | new_hashes
            else 1.0
        ),
    )


def test_compare_versions_recovers_paragraph_diffs_of_any_size(spark):
    pairs = [
        (make_lines(0, 40), make_lines(shift, 40 + 2 * shift)) for shift in range(45)
    ]
    pairs += [(None, None), (None, "a"), ("a", " \n"), ("a\nb\na", "b\r\n\n a ")]
    pairs += [
        *[("a", "b")] * 2,
        ("x" * 10**6, " " * 10**6),
        (make_lines(0, 9000), make_lines(3000, 12_000)),
    ]
    diff_df = compare_versions(make_versions_df(spark, pairs), "old", "new")
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(diff_df))
    diffs = collect_by_key(diff_df, "id", "difference")
    widths = [diffs[i].pop("width") for i in range(len(pairs))]
    assert diffs == {i: expected_diff(*pair) for i, pair in enumerate(pairs)}
    assert (widths[1], widths[-1]) == (16, 4096)
    assert (
        collect_records(compare_versions(make_versions_df(spark, []), "old", "new"))
        == []
    )


def test_fingerprints_decode_small_diffs_and_report_failure_on_large_diffs(spark):
    pairs = [
        (make_lines(0, 9000), make_lines(4, 9003)),
        (None, ""),
        (make_lines(0, 90), make_lines(60, 150)),
    ]
    fingerprints_df = add_fingerprint(
        add_fingerprint(make_versions_df(spark, pairs), "old", "old"), "new", "new"
    )
    fingerprints = collect_by_key(fingerprints_df, "id", "old", "new")
    assert len(fingerprints[0][0]) < 2100 and fingerprints[1] == ("16", "16")
    diffs = collect_by_key(
        compare_fingerprints(fingerprints_df, "old", "new"), "id", "difference"
    )
    assert [diffs[0], diffs[1]] == [
        expected_diff(*pair) | dict(width=16) for pair in pairs[:2]
    ]
    assert (diffs[2]["decoded"], diffs[2]["likeness"]) == (False, None)


def test_null_or_mismatched_width_fingerprints_are_not_decoded(spark):
    diff_df = compare_fingerprints(
        make_versions_df(spark, [("16", "64"), (None, "16")]), "old", "new"
    )
    diffs = collect_by_key(diff_df, "id", "difference")
    assert (diffs[0]["decoded"], diffs[1]) == (False, None)


@pytest.mark.parametrize("broadcast_rows", [relations.MAX_BROADCAST_ROWS, 0])
def test_compare_corpora_returns_only_changed_documents(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relations, "MAX_BROADCAST_ROWS", broadcast_rows)
    old = {
        1: make_lines(0, 3000),
        2: make_lines(0, 90),
        3: "gone",
        5: None,
        None: make_lines(0, 30),
    }
    new = {
        1: make_lines(2, 3001),
        2: make_lines(80, 190),
        4: "come",
        5: "filled",
        None: make_lines(25, 60),
    }
    unchanged = [row for row in make_edge_case_rows() if row[0] is not None]
    snapshots = (
        make_corpus(spark, [*texts.items(), *unchanged]) for texts in (old, new)
    )
    diffs = collect_by_key(compare_corpora(*snapshots), "doc_id", "difference")
    widths = {doc_id: diff.pop("width") for doc_id, diff in diffs.items()}
    assert diffs == {
        doc_id: expected_diff(old.get(doc_id), new.get(doc_id)) for doc_id in old | new
    }
    assert widths == {1: 16, 2: 256, 3: 16, 4: 16, 5: 16, None: 64}


def test_corpora_without_paragraphs_have_empty_diff(spark):
    assert (
        collect_records(compare_corpora(make_corpus(spark, []), make_corpus(spark, [])))
        == []
    )
    assert (
        collect_records(
            compare_corpora(
                make_corpus(spark, [(1, None)]), make_corpus(spark, [(2, " ")])
            )
        )
        == []
    )
