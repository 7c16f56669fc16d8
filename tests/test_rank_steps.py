"""Each flow rank iteration shuffles only a few arrays, regardless of the number of edges."""

import random

import pytest

from tallyhouse.operators.network import rank
from tallyhouse.queries import investigations
from tests.support.tables import at, entry, collect_by_key
from tests.test_network import exact_flow_rank, read_flows


def test_blocks_exchange_one_row_per_pair_and_split_hot_sender(
    spark, make_bank, monkeypatch
):
    rng = random.Random(4)
    edges = [(0, n) for n in range(1, 101)] + [
        rng.sample(range(400), 2) for _ in range(220)
    ]
    bank_dir = make_bank(
        card_transactions=[
            entry(n, sender, rng.randint(1, 99), at(n), to_card_id=receiver)
            for n, (sender, receiver) in enumerate(edges)
        ]
    )
    row_counts, original_measured = [], rank.measured

    def spy_measured(rows, *metrics, **options):
        materialized_df, metric_values = original_measured(rows, *metrics, **options)
        if "largest_gain" in metric_values:
            row_counts.append(materialized_df.count())
        return materialized_df, metric_values

    monkeypatch.setattr(rank, "measured", spy_measured)
    monkeypatch.setattr(rank, "_BUSY_SENDER_EDGES", 20)
    monkeypatch.setattr(rank, "_EDGES_PER_BLOCK", 100)
    scores = collect_by_key(
        investigations.card_flow_rank(spark, bank_dir), "card_id", "score"
    )
    assert scores == pytest.approx(exact_flow_rank(read_flows(bank_dir)), rel=0.009)
    num_blocks = 3
    assert set(row_counts) == {num_blocks * num_blocks + num_blocks}
