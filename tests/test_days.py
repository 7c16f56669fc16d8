"""Banking days are processed incrementally and published only if they reconcile."""

from collections import Counter
from datetime import datetime
from statistics import median_low

import pytest

from tallyhouse import Bank, Changes, Run
from tallyhouse.jobs import days, money
from tallyhouse.queries import days as day_queries
from tallyhouse.queries.money import post_transfers
from tallyhouse.sources.schemas import LEDGER
from tests.support.stops import Stopped, stop_before_commit
from tests.support.tables import (
    at,
    to_multiset,
    make_due_payment,
    call,
    card,
    entry,
    collect_by_key,
    collect_records,
    service,
    user,
)
from tests.support.teller import ReferenceBank


@pytest.mark.parametrize("bank", ["sample_bank", "odd_bank"])
def test_consecutive_days_match_sequential_reference(spark, request, bank):
    bank_path = request.getfixturevalue(bank)
    reference = ReferenceBank(bank_path)
    expected = Counter()
    median_time = median_low(
        row["requested_at"] for row in reference.requests("money_requests")
    )
    cutoffs = median_time, at(days=3)
    for cutoff, period in zip(
        cutoffs, [(datetime.min, median_time), (median_time, datetime.max)]
    ):
        opening_counts = {
            card_id: len(reference.history[card_id]) for card_id in reference.cards
        }
        reference.earned.clear()
        reference.replay(*period)
        reference.cashback_run()
        reference.collect(cutoff)
        for card_id, row in reference.cards.items():
            daily_metrics = (
                len(reference.history[card_id]) - opening_counts[card_id],
                reference.earned[card_id],
            )
            expected[
                (
                    cutoff.date(),
                    card_id,
                    row["balance"],
                    row["is_blocked"],
                    *daily_metrics,
                )
            ] = 1
    assert (
        to_multiset(day_queries.consecutive_bank_days(spark, bank_path, cutoffs))
        == expected
    )


@pytest.fixture
def one_day(make_bank) -> str:
    return make_bank(
        bank_users=[user(1), user(2)],
        cards=[
            card(1, None),
            card(2, 5_000),
            card(3, user_id=2, card_type="savings"),
            card(4, 70, user_id=None),
        ],
        card_transactions=[entry(1, 2, 900, at(days=-3))],
        scheduled_payments=[make_due_payment(1, 2, 300)],
        money_requests=[
            call(1, 2, 4, 1_000),
            call(2, 2, None, 400, op_type="withdrawal"),
            call(3, 4, None, 200, op_type="deposit"),
        ],
    )


def test_next_day_reports_and_applies_only_new_activity(
    spark, one_day, make_bank, new_folder
):
    day1_path, day2_path = new_folder(), new_folder()
    days.bank_day_run(spark, one_day, day1_path, at(days=1))
    assert to_multiset(post_transfers(spark, day1_path), "debited", "credited") == {
        (0, 0): 4
    }
    idle_day_df = day_queries.bank_day_run(spark, day1_path, at(days=2))
    assert to_multiset(idle_day_df, "new_transactions", "cashback") == {
        (0, 0): 3,
        (0, 3): 1,
    }
    feeds_path = make_bank(
        money_requests=[call(1, 2, 4, 1_000), call(30, 4, 1, 5)],
        service_requests=[service(31, "status", transaction_id=6, new_status="failed")],
    )
    bank = days.full_bank_day(spark, day1_path, day2_path, at(days=2), feeds=feeds_path)
    assert collect_by_key(bank.added("money_outcomes"), "seq", "transaction_id") == {
        30: 7
    }
    assert to_multiset(bank["reports"], "created_at") == {
        (at(days=1),): 1,
        (at(days=2),): 1,
    }
    with pytest.raises(ValueError, match="other feeds"):
        money.settle_atm(spark, day1_path, day2_path, feeds=one_day)


def test_control_totals_reconcile_and_day_is_published_exactly_once(
    spark, one_day, new_folder
):
    output_path = new_folder()
    with stop_before_commit(after=6), pytest.raises(Stopped):
        days.controlled_bank_day(spark, one_day, output_path, at(days=1))
    with pytest.raises(FileNotFoundError):
        Bank.open(spark, output_path)
    for allowed_commits in (1, 0):
        with stop_before_commit(after=allowed_commits):
            closing_snapshot = days.controlled_bank_day(
                spark, one_day, output_path, at(days=1)
            )
    totals_df = Bank.open(spark, f"{output_path}/{days.CONTROLS}")["control_totals"]
    assert collect_by_key(totals_df, *totals_df.columns) == {
        1: (0, 0, 0, 300, 0, 0, 300, 0),
        2: (5_000, 0, 400, 0, 1_300, 23, 3_323, 0),
        None: (70, 200, 0, 1_000, 0, 2, 1_272, 0),
    }

    tampered_path = new_folder()
    controls_path = new_folder()
    tampered_cards_df = closing_snapshot.cards.selectExpr(
        "* EXCEPT (balance)", "balance + int(id = 3) AS balance"
    )
    tampered_ledger_df = closing_snapshot.ledger.filter("transaction_type <> 'deposit'")
    Run(spark, output_path, tampered_path).publish(
        Changes({"cards": tampered_cards_df, LEDGER: tampered_ledger_df})
    )
    with pytest.raises(
        days.ReconciliationError, match="2 owners differ, among them {None: 200, 2: 1}"
    ):
        days.reconcile_snapshots(spark, one_day, tampered_path, controls_path)
    assert Bank.open(spark, controls_path)["control_totals"].count() == 3


def test_unbalanced_day_is_not_published(spark, one_day, new_folder, monkeypatch):
    def stub_control_totals(opening, _):
        return opening.users.selectExpr("id AS user_id", "1 AS difference")

    monkeypatch.setattr(days, "control_totals", stub_control_totals)
    output_path = new_folder()
    with pytest.raises(days.ReconciliationError):
        days.controlled_bank_day(spark, one_day, output_path, at(days=1))
    with pytest.raises(FileNotFoundError):
        Bank.open(spark, output_path)


def test_control_totals_reconcile_on_edge_case_data(spark, odd_bank):
    totals = collect_records(day_queries.day_control_totals(spark, odd_bank))
    assert to_multiset(totals, "difference") == {
        (0,): len(to_multiset(ReferenceBank(odd_bank).cards.values(), "user_id"))
    }
    received, sent = (
        sum(row[f"transfers_{direction}"] for row in totals)
        for direction in ("in", "out")
    )
    assert received == sent > 0
