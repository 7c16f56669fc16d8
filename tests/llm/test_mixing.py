"""Test mixing targets against iterative reallocation, and schedules against sequential sampling."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources, build_schedule
from tests.llm.support import make_corpus, make_edge_case_rows, generate_text, words
from tests.support.tables import to_multiset, collect_by_key, collect_records


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = budget * sum(sizes.values())
    uncapped_sources = {source for source in sizes if weights.get(source)}
    while uncapped_sources:
        words_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        for source in uncapped_sources:
            targets[source] = min(
                words_per_weight * weights[source], max_epochs * sizes[source]
            )
        capped_sources = {
            source
            for source in uncapped_sources
            if targets[source] < words_per_weight * weights[source]
        }
        if not capped_sources:
            break
        remaining_budget -= sum(targets[source] for source in capped_sources)
        uncapped_sources -= capped_sources
    return targets


def assert_on_target(
    usage: list[dict], weights: dict, budget: float, max_epochs: float
) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_targets(sizes, weights, budget, max_epochs)
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_words[row["source"]] - row["target"]) < 1
        assert row["taken"] <= max_epochs * row["size"]


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_schedule_matches_sequential_reference_with_bounded_drift(spark):
    block_counts = [700, 0, 1, 260, 39]
    cumulative_counts = list(accumulate(block_counts))
    scheduled_counts = Counter()
    expected = {}
    for i in range(1024):
        source = bisect_right(cumulative_counts, int(f"{i:010b}"[::-1], 2))
        if source < len(block_counts):
            expected[len(expected)] = (source, scheduled_counts[source])
            scheduled_counts[source] += 1
            assert all(
                abs(scheduled_counts[n] - len(expected) * block_counts[n] / 1000) < 4
                for n in range(5)
            )
    sources_df = spark.createDataFrame(
        list(enumerate(block_counts)), "origin int, blocks long"
    )
    assert (
        collect_by_key(build_schedule(sources_df, 5, 1000), "slot", "origin", "block")
        == expected
    )


def test_blocks_have_fixed_size_and_read_documents_from_start(spark, as_if_large):
    rng = random.Random(5)
    sources = ["hot"] * 6 + ["web", "web", "tiny", "unweighted", None]
    rows = [
        (n, generate_text(n, rng.randint(0, 900)), "en", rng.choice(sources))
        for n in range(400)
    ]
    rows += make_edge_case_rows()
    documents_df = make_corpus(spark, rows)
    weights = {"hot": 1, "web": 3, "tiny": 9, None: 2}
    mix = mix_sources(
        documents_df, make_weights_df(spark, weights), 1.2, 2, block_words=500
    )
    usage = collect_records(mix.usage())
    assert to_multiset(usage, "doc_id", "size") == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert_on_target(usage, weights, 1.2, 2)

    block_sizes = Counter()
    words_read = Counter()
    sizes_by_source = defaultdict(dict)
    for chunk in collect_records(mix.pieces.orderBy("slot", "block_offset")):
        doc_key = (chunk["doc_id"], chunk["size"], chunk["copy"], chunk["epoch"])
        assert (chunk["block_offset"], chunk["first_word"]) == (
            block_sizes[chunk["slot"]],
            words_read[doc_key],
        )
        block_sizes[chunk["slot"]] += chunk["n_words"]
        words_read[doc_key] += chunk["n_words"]
        sizes_by_source[chunk["origin"]["source"]][chunk["slot"]] = block_sizes[
            chunk["slot"]
        ]
    assert list(block_sizes) == list(range(len(block_sizes)))
    assert {
        size for sizes in sizes_by_source.values() for size in [*sizes.values()][:-1]
    } == {500}

    sampled_df = mix.whole_documents(documents_df)
    assert to_multiset(sampled_df).keys() <= to_multiset(documents_df).keys()
    assert to_multiset(sampled_df, "doc_id") == Counter(
        doc_key[:1] for doc_key in words_read if 2 * words_read[doc_key] >= doc_key[1]
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents_df = make_corpus(spark, [(n, generate_text(n, 10)) for n in range(100)])
    baseline, repartitioned, reseeded = (
        to_multiset(
            mix_sources(df, make_weights_df(spark, {"web": 1}), 0.5, seed=seed).usage()
        )
        for df, seed in (
            (documents_df, 1),
            (documents_df.repartition(7), 1),
            (documents_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "too few words")]])
def test_corpus_too_small_for_budget_is_capped_at_max_epochs(spark, rows):
    documents_df = make_corpus(spark, rows)
    usage_df = mix_sources(
        documents_df, assign_cyclic_weights(documents_df, (1,)), budget=5, max_epochs=2
    ).usage()
    assert collect_by_key(usage_df, "doc_id", "taken") == {
        n: 2 * len(words(text)) for n, text in rows
    }


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a10", "a2", "￿", "😀", None]
    documents_df = make_corpus(spark, [(0, "", "en", source) for source in sources * 2])
    weights_df = assign_cyclic_weights(documents_df, (3, 1, 2, 7))
    assert collect_by_key(weights_df, "source", "weight") == dict(
        zip(sources, (3, 1, 2, 7, 3, 1))
    )


def test_source_mix_query_meets_all_targets(spark, sample_corpus, sample_texts):
    usage = collect_records(queries.source_mix(spark, sample_corpus))
    assert to_multiset(usage, "doc_id", "size") == {
        (n, len(words(t))): 1 for n, t in sample_texts.items()
    }
    sources = sorted({row["source"] for row in usage})
    assert_on_target(usage, dict(zip(sources, (3, 1, 2) * len(sources))), 1.5, 2)
