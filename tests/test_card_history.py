"""Settlement selects each card's latest ledger rows once, for the current and later batches."""

from tallyhouse.jobs import money
from tallyhouse.operators.rules import tails
from tallyhouse.sources.schemas import TAILS
from tests.support.tables import at, to_multiset, call, card, entry


def test_recent_history_is_selected_once_for_fraud_checks_and_saved(
    spark, make_bank, new_folder, monkeypatch
):
    bank_path = make_bank(
        cards=[card(1, 1000), card(2)],
        card_transactions=[
            entry(n, 1, 9999 if n < 5 else 5, at(days=n - 30)) for n in range(15)
        ],
        money_requests=[call(1, 1, 2, 51)],
    )
    cutoffs, original_last_rows = [], tails.last_rows

    def spy_last_rows(ledger, cutoff, policy):
        cutoffs.append(cutoff)
        return original_last_rows(ledger, cutoff, policy)

    monkeypatch.setattr(tails, "last_rows", spy_last_rows)
    bank = money.settle_transfers(spark, bank_path, new_folder())
    assert to_multiset(bank.added("card_transactions"), "amount", "is_flagged") == {
        (51, True): 1
    }
    assert to_multiset(bank[TAILS], "amount") == {(5,): 10, (51,): 1}
    assert len(cutoffs) == 1
