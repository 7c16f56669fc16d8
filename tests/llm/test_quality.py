"""Test metrics against plain Python, sketches against exact quantiles and filters against labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import quantiles, queries
from tallyhouse.llm.quality import assess_quality, filter_by_quality
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, words
from tests.support.tables import (
    to_multiset,
    collect_by_key,
    get_physical_plan,
    collect_records,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(doc_words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "#$ ", "😀\t", "\n", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n // 2))) for n in range(200)
    ] + make_edge_case_rows()
    assessed = assess_quality(make_corpus(spark, rows))
    assert to_multiset(assessed, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*row[:2]) for row in rows
    )
    assert (True, True) not in to_multiset(assessed, "base_failed", "kept")
    assert collect_records(assess_quality(make_corpus(spark, []))) == []


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 4, 3000), np.zeros(500))
    rows = [(0, n % 7, float(x)) for n, x in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, part int, x double")
    partial_sketches = quantiles.build_quantile_sketch(df, ["k", "part"], "x")
    assert to_multiset(quantiles.merge(partial_sketches, ["k"])) == to_multiset(
        quantiles.build_quantile_sketch(df, ["k"], "x")
    )
    probabilities = dict(low=0.1, middle=0.5, high=0.99)
    (estimates,) = collect_records(
        quantiles.estimate_quantiles(partial_sketches, ["k"], **probabilities).select(
            *probabilities
        )
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert list(estimates.values()) == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_thresholds_use_own_group_or_fall_back_to_broader_group(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 40).replace(" ", " $")

    rows = [(n, generate_text(n, 40), "en", "web") for n in range(400)]
    rows += [(1000 + n, generate_symbol_heavy_text(n), "en", None) for n in range(60)]
    rows += [
        (2000 + n, generate_symbol_heavy_text(n), None, f"site{n}") for n in range(60)
    ]
    rows += [
        rows[0],
        (3000, generate_symbol_heavy_text(0), "en", "web"),
        (3001, generate_symbol_heavy_text(0), "en", "small"),
    ]
    rows += [
        (3002, generate_symbol_heavy_text(0), "rare", "small"),
        (3003, None),
        (3004, generate_text(0, 9)),
    ]
    documents = make_corpus(spark, rows)
    rejected = assess_quality(documents).filter("NOT kept")
    assert collect_by_key(rejected, "doc_id", "outliers") == {
        3000: ["symbols"],
        3001: ["symbols"],
        3002: ["symbols"],
        3003: [],
        3004: [],
    }
    assert to_multiset(filter_by_quality(documents)) == to_multiset(
        documents.filter("doc_id < 3000")
    )


def test_query_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_corpus, sample_texts, sample_labels
):
    verdicts = queries.quality_verdicts(spark, sample_corpus)
    assert not re.search("Python|Arrow", get_physical_plan(verdicts))
    assert to_multiset(verdicts, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*item) for item in sample_texts.items()
    )
    confusion_matrix = Counter(
        (sample_labels[row["doc_id"]]["quality"], row["kept"])
        for row in collect_records(verdicts.filter("NOT base_failed"))
        if row["doc_id"] in sample_labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
