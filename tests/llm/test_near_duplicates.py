"""Test near-duplicate groups against brute force, and the min-max estimator's bias and variance."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates, queries
from tallyhouse.llm.minmax import MinMaxHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    make_corpus,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.tables import to_multiset, collect_records


def brute_force_near_duplicates(rows: list[tuple], width: int) -> Counter:
    shingle_sets = []
    for tokens in (words(ascii_lower(row[1])) for row in rows):
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            groups[i] != groups[j]
            and overlap
            and 9 * overlap >= 4 * (len(left) + len(right))
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    expected = Counter()
    for row, shingles, group in zip(rows, shingle_sets, groups):
        doc_ids = {
            other_row[0]
            for other_row, other_group in zip(rows, groups)
            if other_group == group
        } - {None}
        expected[
            row[0],
            len(shingles),
            min(doc_ids, default=None),
            row[0] == min(doc_ids, default=None),
        ] += 1
    return expected


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    tokens = text.split()
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def make_near_duplicates(num_docs: int, max_edits: int) -> list[tuple]:
    """Generate documents by mutating earlier ones, giving similarities above and below the threshold."""
    rng = random.Random(6)
    texts = [generate_text(seed, 100) for seed in range(10, 14)]
    while len(texts) < num_docs:
        texts.append(
            mutate_text(rng.choice(texts), rng.randint(0, max_edits), len(texts))
        )
    return list(zip(rng.sample(range(1000), num_docs), texts))


@pytest.mark.parametrize(("width", "changes"), [(2, 8), (5, 4)])
def test_groups_match_brute_force(spark, as_if_large, width, changes):
    rows = make_near_duplicates(200, changes) + make_edge_case_rows()
    rows += [
        (2001, "A b c d e"),
        (2002, "a B c d e f"),
        (2003, " one\n"),
        (None, rows[0][1]),
    ]
    groups_df = group_near_duplicates(
        make_corpus(spark, rows), hashing=MinMaxHash(width)
    )
    assert to_multiset(groups_df) == brute_force_near_duplicates(rows, width)


def test_groups_match_brute_force_when_all_documents_share_one_bucket(spark):
    class SingleBucketHash(MinMaxHash):
        def sign(self, df):
            return (
                MinMaxHash(2)
                .sign(df)
                .selectExpr("* EXCEPT (buckets)", "array(0L) AS buckets")
            )

        def shingle(self, df):
            return MinMaxHash(2).shingle(df)

    rows = make_near_duplicates(300, 9)
    rows += [(1000 + n, " ".join(text.split()[n % 30 :])) for n, text in rows[:100]]
    groups_df = group_near_duplicates(
        make_corpus(spark, rows), hashing=SingleBucketHash()
    )
    assert to_multiset(groups_df) == brute_force_near_duplicates(rows, 2)


def test_comparison_count_is_linear_in_document_count(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    rows = [(n, mutate_text(generate_text(0, 300), n % 2, n)) for n in range(3000)]
    rows += [
        (n, f"{generate_text(1, 80)} {generate_text(n, 20)}") for n in range(3000, 4500)
    ]
    deduplicated_df = group_near_duplicates(make_corpus(spark, rows)).filter("kept")
    assert to_multiset(deduplicated_df, "doc_id") == {
        (n,): 1 for n in [0, *range(3000, 4500)]
    }
    assert sum(pair_counts) < 4 * len(rows)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(0, 200)
    duplicate_rows = [
        (5, text.upper()),
        (None, text),
        (7, mutate_text(text, 1, 1)),
        (2, text),
        (9002, ""),
    ]
    expected_rows = [(2, text), *dict.fromkeys(make_edge_case_rows())]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, duplicate_rows + expected_rows)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        make_corpus(spark, expected_rows)
    )
    assert collect_records(drop_near_duplicates(make_corpus(spark, []))) == []


def test_estimator_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHash(1, bands=8, band_rows=8)
    num_trials = 6000
    texts = [f"{n}a {n}b {n}{suffix}" for n in range(num_trials) for suffix in "cd"]
    signatures = hasher.signatures(*hasher.shingle_sets(pa.array(texts)))
    estimates = np.mean(signatures[::2] == signatures[1::2], axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * (0.5 * 0.5 / 64)


def test_near_duplicate_query_matches_reference_sql(spark, sample_corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_corpus}/documents.parquet'"
        )
        expected = Counter(connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall())
    assert to_multiset(queries.near_duplicate_groups(spark, sample_corpus)) == expected
