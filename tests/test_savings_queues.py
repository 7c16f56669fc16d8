"""Savings card queues are pruned before settlement only for high-volume owners."""

from tallyhouse.operators.settlement import legs
from tests.support.tables import at, call, card, collect_records
from tests.test_settlement import transfers_equal_one_by_one


def test_savings_queue_pruning_excludes_low_volume_owners(
    spark, as_if_large, make_bank, new_folder, monkeypatch
):
    savings_cards = [
        card(10 + n, user_id=1 + n % 2, card_type="savings") for n in range(4)
    ]
    bank_dir = make_bank(
        cards=[card(1, 10_000), card(2, 100), card(3), card(4), *savings_cards],
        money_requests=[
            call(0, 2, 4, 100, requested_at=at(0)),
            *(call(n, 1, 3, 100, requested_at=at(400 * n)) for n in range(1, 20)),
        ],
    )
    pruned_accounts = set()
    original_within_reach = legs._within_reach

    def spy_within_reach(queues, *args):
        pruned_accounts.update(row["account"] for row in collect_records(queues.rows))
        return original_within_reach(queues, *args)

    monkeypatch.setattr(legs, "_within_reach", spy_within_reach)
    transfers_equal_one_by_one(spark, bank_dir, new_folder)
    assert pruned_accounts == {1}
