"""Test segments against brute-force search and toxicity scores against held-out labels.

The insults and the surrounding texts are synthetic.
"""

import os
import random
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.segments import ExtremeValueLaw, find_maximal_segments
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import auc, make_corpus, make_edge_case_rows, generate_text
from tests.support.tables import (
    to_multiset,
    collect_by_key,
    get_physical_plan,
    collect_records,
)

INSULTS = ("grobnik", "snarfle", "zögling")


def brute_force_spans(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, end + 1), 2)
    ]
    best_score, _, a, b = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    return [
        *brute_force_spans(scores, start, a),
        (a, b - 1, best_score),
        *brute_force_spans(scores, b, end),
    ]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force_search(scores):
    segments = find_maximal_segments(
        ((n, gain) for n, gain in enumerate(scores) if gain > 0), drift=2
    )
    spans = [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in segments
    ]
    assert spans == brute_force_spans(scores, 0, len(scores))


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(500, 5000, 40_000)
    distribution = ExtremeValueLaw.fit(
        (np.log(0.1 * lengths) + rng.gumbel(size=len(lengths))) / 2, lengths
    )
    assert distribution.decay == pytest.approx(2, rel=0.07)
    assert distribution.log_rate - distribution.decay * 5 == pytest.approx(
        np.log(0.1) - 2 * 5, abs=0.2
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (
            n,
            generate_text(n, 150).replace(
                "7w ", f"7w {rng.choice(INSULTS)} ", 3 * (n % 6 == 0)
            ),
        )
        for n in range(10, 600)
    ]
    labels = [(n, int(n % 6 == 0)) for n, _ in rows]
    labels += [(None, 1), (9001, 0), (9002, None), (9007, 0), (12, 0), (777, 1)]
    return fit_toxicity(
        make_corpus(spark, rows + make_edge_case_rows()), make_labels_df(spark, labels)
    )


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    passages = ["GROBNIK, you 1w snarfle", "zöglinge and grobniks"]
    text = f"İ😀 {generate_text(5, 50_000)} «{passages[0]}»! {generate_text(6, 50_000)}\n{passages[1]}."
    (result,) = collect_records(score_toxicity(make_corpus(spark, [(1, text)]), model))
    assert [
        text[span["start"] : span["end"]] for span in result["passages"]
    ] == passages
    assert result["score"] > 0.5


def test_toxicity_filter_preserves_clean_and_edge_case_rows(spark, model):
    documents = make_corpus(spark, make_edge_case_rows() + [(1, "snarfle grobnik")] * 2)
    non_toxic_df = drop_toxic(documents, model)
    assert get_physical_plan(non_toxic_df).count("ArrowEvalPython") == 1
    assert to_multiset(non_toxic_df) == to_multiset(
        make_corpus(spark, make_edge_case_rows())
    )
    blank_df = documents.filter("doc_id IN (9001, 9002)")
    scores = collect_by_key(score_toxicity(blank_df, model), "doc_id", "score")
    assert 0 <= scores[9001] == scores[9002] < 0.1
    assert collect_records(score_toxicity(make_corpus(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_without_both_label_classes(spark, labels):
    documents = make_corpus(spark, [(1, "grobnik")])
    untrained_model = fit_toxicity(documents, make_labels_df(spark, labels))
    assert collect_by_key(
        score_toxicity(documents, untrained_model), "doc_id", "score"
    ) == {1: 0}


def test_query_is_accurate_on_held_out_labels(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = collect_by_key(read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    scores_by_label = [[], []]
    for row in collect_records(queries.toxicity_scores(spark, data_dir)):
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)
        if row["held_out"] and row["doc_id"] in labels:
            scores_by_label[labels[row["doc_id"]]].append(row["score"])
    false_positive_rate, recall = (
        np.mean(np.array(scores) >= 0.5) for scores in scores_by_label
    )
    assert (
        auc(scores_by_label[1], scores_by_label[0]) > 0.95
        and recall > 0.9
        and false_positive_rate < 0.01
    )
