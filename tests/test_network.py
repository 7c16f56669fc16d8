"""Check graph analyses and laundering detection against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.operators.analytics import laundering
from tallyhouse.plans.ordered import SLICE_ROWS_SETTING
from tallyhouse.queries import investigations
from tallyhouse.queries.defaults import FLOWS_SQL
from tests.support.tables import (
    assert_matches_sql,
    at,
    entry,
    collect_by_key,
    read_bank,
    collect_records,
    run_sql,
)


def read_flows(bank_dir: str) -> list[dict]:
    return run_sql(bank_dir, f"{FLOWS_SQL} ORDER BY created_at, id").to_pylist()


def test_mutual_groups_match_breadth_first_search(spark, any_bank):
    edges = {(row["from_card_id"], row["to_card_id"]) for row in read_flows(any_bank)}
    adjacency = defaultdict(set)
    for sender, receiver in edges:
        if (receiver, sender) in edges:
            adjacency[sender].add(receiver)
    tables = read_bank(any_bank)
    case_transaction_ids = {case["transaction_id"] for case in tables["fraud_cases"]}
    suspect_cards = {
        row["from_card_id"]
        for row in tables["card_transactions"]
        if row["id"] in case_transaction_ids
    }
    expected = {}
    for start in adjacency:
        if start not in expected:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(adjacency[card] for card in frontier)) - component
                )
            expected |= dict.fromkeys(
                component,
                (min(component), len(component), len(component & suspect_cards)),
            )
    groups_df = investigations.mutual_transfer_groups(spark, any_bank)
    assert collect_by_key(groups_df, *groups_df.columns) == expected


def test_fund_tracing_matches_chronological_scan(spark, any_bank):
    cases = read_bank(any_bank)["fraud_cases"]
    seed_ids = {case["transaction_id"] for case in cases if case["status"] == "blocked"}
    first_taint, received_counts = {}, Counter()
    for row in read_flows(any_bank):
        sender_taint = first_taint.get(row["from_card_id"])
        if row["id"] in seed_ids or (
            sender_taint and sender_taint[0] < row["created_at"]
        ):
            first_taint.setdefault(row["to_card_id"], (row["created_at"], row["id"]))
            received_counts[row["to_card_id"]] += 1
    traced_df = investigations.trace_suspect_funds(spark, any_bank)
    expected = {
        card: (*first_taint[card], received_counts[card]) for card in first_taint
    }
    assert collect_by_key(traced_df, *traced_df.columns) == expected


def test_taint_propagates_through_long_chain_but_not_simultaneous_transfers(
    spark, as_if_large, make_bank
):
    ledger = [entry(n, n, 5, at(min(n, 499)), to_card_id=n + 1) for n in range(502)]
    case = dict(transaction_id=0, reason="velocity", status="blocked")
    bank_dir = make_bank(card_transactions=ledger, fraud_cases=[case])
    traced_df = investigations.trace_suspect_funds(spark, bank_dir)
    assert collect_by_key(traced_df, "card_id", "via_transaction_id") == {
        n + 1: n for n in range(500)
    }


def exact_flow_rank(flows: list[dict]) -> dict[int, float]:
    cards = sorted(
        {row[column] for row in flows for column in ("from_card_id", "to_card_id")}
    )
    index = {card: position for position, card in enumerate(cards)}
    weights = np.zeros((len(cards), len(cards)))
    for row in flows:
        weights[index[row["to_card_id"]], index[row["from_card_id"]]] += row["amount"]
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(cards)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            cards, np.linalg.solve(coefficients, np.full(len(cards), 0.15) / len(cards))
        )
    )


def test_flow_rank_is_within_one_percent_of_exact_solution(spark, any_bank):
    scores = collect_by_key(
        investigations.card_flow_rank(spark, any_bank), "card_id", "score"
    )
    assert scores == pytest.approx(exact_flow_rank(read_flows(any_bank)), rel=0.01)
    assert not scores or sum(scores.values()) == pytest.approx(1)


def test_flow_rank_converges_with_closed_cycle(spark, make_bank):
    edges = [(1, 2), (2, 1), (3, 4), *((n, 1) for n in range(5, 12))]
    bank_dir = make_bank(
        card_transactions=[
            entry(n, src, 7, at(n), to_card_id=dst)
            for n, (src, dst) in enumerate(edges)
        ]
    )
    scores = collect_by_key(
        investigations.card_flow_rank(spark, bank_dir), "card_id", "score"
    )
    assert scores == pytest.approx(exact_flow_rank(read_flows(bank_dir)), rel=0.01)


def test_communities_are_not_merged_by_shared_hub_and_rank_by_fraud(
    spark, as_if_large, make_bank
):
    cliques = [range(start, start + 5) for start in range(10, 70, 10)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] * 2
    edges += [(card, 99) for clique in cliques for card in clique] + [
        (14, 20),
        (None, 10),
        (7, 7),
    ]
    ledger = [
        entry(n, src, 7, at(n), to_card_id=dst) for n, (src, dst) in enumerate(edges)
    ]
    cases = [
        dict(transaction_id=row["id"], reason="review", status="pending")
        for row in ledger * 2
        if row["from_card_id"] == 31
    ]
    bank_dir = make_bank(card_transactions=ledger, fraud_cases=cases)
    communities_df = investigations.transfer_communities(spark, bank_dir).filter(
        "card_id <> 99"
    )
    expected = {card: clique[0] for clique in cliques for card in clique}
    assert collect_by_key(communities_df, "card_id", "community_id") == expected
    top_ranked = collect_records(communities_df.filter("fraud_rank = 1"))[0]
    assert (top_ranked["community_id"], top_ranked["fraud_share"]) == (30, 7 / 25)


def test_communities_cover_network_with_high_modularity(spark, any_bank):
    membership = collect_by_key(
        investigations.transfer_communities(spark, any_bank), "card_id", "community_id"
    )
    edges = [
        (membership[row["from_card_id"]], membership[row["to_card_id"]])
        for row in read_flows(any_bank)
    ]
    if len(edges) > 10_000:
        volumes = Counter(community for pair in edges for community in pair)
        internal_fraction = sum(a == b for a, b in edges) / len(edges)
        expected_fraction = sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )
        assert internal_fraction - expected_fraction > 0.35
        cut_sizes = Counter(frozenset(pair) for pair in edges if pair[0] != pair[1])
        assert all(
            2 * len(edges) * n <= volumes[a] * volumes[b]
            for (a, b), n in cut_sizes.items()
        )


@pytest.fixture
def dense_bank(make_bank) -> str:
    """Build a bank with frequent transfers among a few cards, using boundary amounts and timestamps."""
    rng = random.Random(5)
    ledger = [
        entry(
            n,
            rng.choice([1, 1, *range(1, 9)]),
            rng.choice(
                [rng.randint(1, 12), rng.randint(88, 112), 10**18 - rng.randint(0, 1)]
            ),
            at(1800 * rng.randint(0, 150) + rng.choice([0, 0, 0, 1e-6])),
            to_card_id=rng.choice([1, 1, *range(1, 9)]),
        )
        for n in range(1200)
    ]
    return make_bank(card_transactions=ledger)


def test_pass_through_matches_sql_for_hot_cards(spark, as_if_large, dense_bank):
    result_df = investigations.pass_through_transfers(spark, dense_bank)
    assert_matches_sql(result_df, dense_bank, investigations.PASS_THROUGH_TRANSFERS_SQL)


def test_pass_through_matches_sql_with_skewed_bucket(spark, as_if_large, make_bank):
    rng = random.Random(6)
    edges = [(1, 2), (3, 1), (3, 1), (3, 1)]
    ledger = [
        entry(n, src, rng.randint(1000, 1150), at(rng.randint(0, 9)), to_card_id=dst)
        for n, (src, dst) in enumerate(edges * 200)
    ]
    bank_dir = make_bank(card_transactions=ledger)
    result_df = investigations.pass_through_transfers(spark, bank_dir)
    assert_matches_sql(result_df, bank_dir, investigations.PASS_THROUGH_TRANSFERS_SQL)


def test_pass_through_sweep_scales_linearly_for_hot_card_with_increasing_amounts(
    spark, configure, make_bank, monkeypatch
):
    configure(SLICE_ROWS_SETTING, 100)
    row_counts, original_sweep = [], laundering._sweep

    def spy_sweep(rows, *args):
        row_counts[-1] += rows.count()
        return original_sweep(rows, *args)

    monkeypatch.setattr(laundering, "_sweep", spy_sweep)
    for size in (2000, 4000):
        row_counts.append(0)
        ledger = [entry(n, 1, 10**6 + n, at(n / 10), to_card_id=2) for n in range(size)]
        ledger += [
            entry(-n, 3, 1_111_111 + 11 * n, at(n / 10), to_card_id=1)
            for n in range(1, 99)
        ]
        bank_dir = make_bank(card_transactions=ledger)
        result_df = investigations.pass_through_transfers(spark, bank_dir)
        assert_matches_sql(
            result_df, bank_dir, investigations.PASS_THROUGH_TRANSFERS_SQL
        )
    assert row_counts[1] < 2.1 * row_counts[0]


def test_round_trips_match_sql_for_hot_cards(
    spark, as_if_large, dense_bank, monkeypatch
):
    monkeypatch.setattr(laundering, "TRANSFERS_PER_PART", 3)
    result_df = investigations.round_trip_transfers(spark, dense_bank)
    assert_matches_sql(result_df, dense_bank, investigations.ROUND_TRIP_TRANSFERS_SQL)
