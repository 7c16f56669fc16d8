"""Test cross-entropy losses against pure-Python bigram models, and scores against held-out labels."""

import math
from collections import Counter
from itertools import pairwise
from statistics import fmean
from zlib import crc32

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.cross_entropy import fit_model_pair, score_cross_entropy
from tests.llm.support import (
    auc,
    make_corpus,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.tables import collect_by_key, collect_records


def reference_cross_entropy(target, background, eval_rows, min_count):
    word_counts = Counter(word for row in target for word in words(ascii_lower(row[1])))
    vocab = {word for word in word_counts if word_counts[word] >= min_count}

    def extract_bigrams(rows):
        return [
            bigram
            for row in rows
            for bigram in pairwise(
                [0, *(w if w in vocab else 1 for w in words(ascii_lower(row[1]))), 0]
            )
        ]

    def fit_model(counts, discount):
        context_counts = Counter()
        backoff_mass = Counter()
        for (context, _), count in counts.items():
            context_counts[context] += count
            backoff_mass[context] += min(count, discount)
        total_count = context_counts.total()

        def probability(context, token):
            unigram_prob = (context_counts[token] + discount) / (
                total_count + (len(vocab) + 2) * discount
            )
            discounted_count = max(counts[context, token] - discount, 0)
            return (
                (discounted_count + backoff_mass[context] * unigram_prob)
                / context_counts[context]
                if context_counts[context]
                else unigram_prob
            )

        assert sum(probability(1, token) for token in [0, 1, *vocab]) == pytest.approx(
            1
        )
        return probability

    bigram_counts = [Counter(extract_bigrams(rows)) for rows in (target, background)]
    models = [
        fit_model(counts, counts.total() / min(map(Counter.total, bigram_counts)))
        for counts in bigram_counts
    ]
    expected = {}
    for doc_id in {row[0] for row in eval_rows}:
        bigrams = extract_bigrams(row for row in eval_rows if row[0] == doc_id)
        losses = [
            -fmean(math.log2(probability(*bigram)) for bigram in bigrams)
            for probability in models
        ]
        expected[doc_id] = pytest.approx(
            (len(bigrams), *losses, losses[0] - losses[1]), abs=1e-5
        )
    return expected


def test_losses_match_reference_for_any_frequent_bigram_limit(spark, as_if_large):
    target = [
        (n, generate_text(n, 300, vocabulary=5 + n)) for n in range(60)
    ] + make_edge_case_rows()[:5]
    background = [
        (100 + n, generate_text(-n, 400, vocabulary=70)) for n in range(60)
    ] + make_edge_case_rows()
    eval_rows = (
        target[:9] + background[50:] + [(500, generate_text(500, 50, 90).upper())]
    )
    models = fit_model_pair(
        make_corpus(spark, target), make_corpus(spark, background), min_uses=37
    )
    results = []
    for max_frequent in (1, 2000, 10**9):
        scores_df = score_cross_entropy(
            make_corpus(spark, eval_rows), models, max_frequent
        ).drop("n_backoffs")
        results.append(collect_by_key(scores_df, *scores_df.columns))
    assert results[0] == results[1] == results[2]
    assert results[0] == reference_cross_entropy(target, background, eval_rows, 37)


def test_word_seen_twice_stays_in_vocabulary_of_large_target(spark):
    target = [(n, generate_text(n, 50_000, vocabulary=20)) for n in range(9)] + [
        (9, "rare pair " * 2)
    ]
    background = [*target, (10, "never seen")]
    eval_rows = [(1, "rare pair"), (2, "never seen")]
    models = fit_model_pair(make_corpus(spark, target), make_corpus(spark, background))
    scores_df = score_cross_entropy(make_corpus(spark, eval_rows), models).drop(
        "n_backoffs"
    )
    assert collect_by_key(scores_df, *scores_df.columns) == reference_cross_entropy(
        target, background, eval_rows, 2
    )


def test_losses_match_reference_for_any_frequent_word_limit(spark, as_if_large):
    target = [
        (n, generate_text(n, 300, vocabulary=5 + 40 * n)) for n in range(30)
    ] + make_edge_case_rows()[:5]
    target.append((50, "target only " * 9))
    background = [
        (100 + n, generate_text(-n, 400, vocabulary=900)) for n in range(30)
    ] + make_edge_case_rows()
    eval_rows = target[25:] + background[25:]
    results = []
    for word_limit in (0, 40, 10**9):
        models = fit_model_pair(
            make_corpus(spark, target), make_corpus(spark, background), 2, word_limit
        )
        scores_df = score_cross_entropy(
            make_corpus(spark, eval_rows), models, max_frequent_words=word_limit
        )
        results.append(collect_by_key(scores_df, *scores_df.drop("n_backoffs").columns))
    assert results[0] == results[1] == results[2]
    assert results[0] == reference_cross_entropy(target, background, eval_rows, 2)


def test_empty_corpora_give_uniform_models(spark):
    empty_df = make_corpus(spark, [])
    models = fit_model_pair(empty_df, empty_df)
    assert collect_records(score_cross_entropy(empty_df, models)) == []
    scores_df = score_cross_entropy(make_corpus(spark, [(1, "a b")]), models)
    assert collect_by_key(scores_df, *scores_df.columns) == {1: (3, 3, 1.0, 1.0, 0.0)}


def test_low_quality_documents_score_higher_than_held_out_high_quality(
    spark, sample_corpus, sample_texts, sample_labels
):
    scores = collect_by_key(
        queries.cross_entropy_scores(spark, sample_corpus), "doc_id", "score"
    )
    assert scores.keys() == sample_texts.keys()
    low_quality_scores = [
        scores[doc_id]
        for doc_id, label in sample_labels.items()
        if not label["quality"]
    ]
    high_quality_scores = [
        scores[doc_id]
        for doc_id, label in sample_labels.items()
        if label["quality"] and crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert auc(low_quality_scores, high_quality_scores) > 0.85
