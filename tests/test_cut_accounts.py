"""A skewed account split into slices adds no work to settlement passes that do not involve it."""

from tallyhouse.operators.settlement import engine
from tests.support.tables import at, call, card
from tests.test_settlement import count_settlement_passes, transfers_equal_one_by_one


def test_opening_states_are_recomputed_only_after_split_account_is_processed(
    spark, as_if_large, make_bank, new_folder, monkeypatch, caplog
):
    payer_ids = range(10, 30)
    chain_sender_ids = range(100, 103)
    bank_path = make_bank(
        cards=[
            card(1),
            *(card(n, 5) for n in payer_ids),
            *(card(n) for n in range(100, 104)),
        ],
        money_requests=[
            *(call(n, n, 1, 5, requested_at=at(n)) for n in payer_ids),
            *(call(n, n, n + 1, 5, requested_at=at(n)) for n in chain_sender_ids),
        ],
    )
    effect_counts, original_carry = [], engine._carry

    def spy_carry(effects, previous):
        effect_counts.append(effects.count())
        return original_carry(effects, previous)

    monkeypatch.setattr(engine, "_carry", spy_carry)
    with caplog.at_level("INFO", "tallyhouse"):
        transfers_equal_one_by_one(spark, bank_path, new_folder)
    assert all(effect_counts)
    assert 0 < len(effect_counts) < count_settlement_passes(caplog)
