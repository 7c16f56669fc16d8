"""Quiet accounts, which skip the first settlement pass, would not have rejected any request in it."""

import pytest

from tallyhouse.jobs import money, services
from tallyhouse.operators.settlement import account, engine
from tallyhouse.operators.settlement.quiet import mark_quiet
from tallyhouse.plans.scans import PartitionScan
from tests.support.tables import (
    at,
    to_multiset,
    call,
    card,
    entry,
    collect_by_key,
    collect_records,
)


@pytest.fixture
def quiet_accounts(monkeypatch) -> set[int]:
    """Record the accounts marked quiet and scan them anyway to verify that they emit no records."""
    account_ids = set()

    def mark_and_verify(rows, terms):
        marked_df = mark_quiet(rows, terms)
        quiet_df = engine._sort_for_scan(marked_df.filter("quiet"))
        assert (
            collect_records(
                PartitionScan(account.walk, account.RECORD_SCHEMAS, terms, False)(
                    quiet_df
                )
            )
            == []
        )
        account_ids.update(row["account"] for row in collect_records(quiet_df))
        return marked_df

    monkeypatch.setattr(engine, "mark_quiet", mark_and_verify)
    return account_ids


def test_many_accounts_are_quiet_on_typical_day(
    spark, sample_bank, new_folder, quiet_accounts
):
    services.replay_all_requests(spark, sample_bank, new_folder())
    assert len(quiet_accounts) > 200


def test_accounts_are_quiet_up_to_each_rule_threshold(
    spark, make_bank, new_folder, quiet_accounts
):
    def make_transfer(seq: int, sender: int, receiver: int) -> dict:
        return call(seq, sender, receiver, 100) | dict(requested_at=at(400))

    bank_dir = make_bank(
        cards=[
            *(card(card_id, 1000) for card_id in (1, 2, 3, 4, 7)),
            card(5, 99),
            card(6, 901, limit_amount=1000),
            card(8, 0, user_id=1, card_type="savings"),
        ],
        card_transactions=[
            *(entry(transaction_id, 3, 1, at(99)) for transaction_id in (1, 2)),
            *(entry(transaction_id, 4, 1, at(100)) for transaction_id in (3, 4)),
        ],
        money_requests=[
            *(make_transfer(card_id, card_id, 2) for card_id in (1, 3, 4, 5)),
            make_transfer(7, 7, 6),
        ],
    )
    cards_df = money.settle_transfers(spark, bank_dir, new_folder()).cards
    assert quiet_accounts == {1, 2, 3, 7}
    expected_balances = {1: 895, 2: 1300, 3: 900, 4: 900, 5: 99, 6: 1001, 7: 900, 8: 5}
    assert collect_by_key(cards_df, "id", "balance") == expected_balances
    assert to_multiset(cards_df.filter("is_blocked"), "id") == {(4,): 1, (6,): 1}
