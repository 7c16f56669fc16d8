"""Parallel settlement produces the same outcomes and tables as the sequential reference."""

import random
from collections import Counter
from functools import partial

import pytest

from tallyhouse import Policy
from tallyhouse.jobs import money, services
from tallyhouse.operators.settlement import engine
from tallyhouse.plans.ordered import SLICE_ROWS_SETTING
from tallyhouse.plans.relations import aggregate
from tallyhouse.queries import days as day_queries
from tallyhouse.queries import money as money_queries
from tallyhouse.queries import services as service_queries
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tests.support.odd_bank import MILLION, EdgeCaseBankGenerator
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

OUTCOME_COLUMNS = ("seq", "accepted", "reason", "card_balance", "card_blocked")


def transfers_equal_one_by_one(spark, any_bank, new_folder):
    reference = ReferenceBank(any_bank)
    expected = map(
        reference.transfer, reference.requests("money_requests", op_type="transfer")
    )
    bank = money.settle_transfers(spark, any_bank, new_folder())
    assert to_multiset(bank["money_outcomes"], *OUTCOME_COLUMNS) == to_multiset(
        expected, *OUTCOME_COLUMNS
    )
    reference.assert_same_as(bank)


def atm_calls_equal_one_by_one(spark, any_bank, new_folder):
    reference = ReferenceBank(any_bank)
    atm_requests = [
        row
        for row in reference.requests("money_requests")
        if row["op_type"] != "transfer"
    ]
    bank = money.settle_atm(spark, any_bank, new_folder())
    assert to_multiset(bank["money_outcomes"], *OUTCOME_COLUMNS) == to_multiset(
        map(reference.atm, atm_requests), *OUTCOME_COLUMNS
    )
    reference.assert_same_as(bank)


def scheduled_payments_equal_one_by_one(spark, any_bank, new_folder):
    expected = ReferenceBank(any_bank).collect(DEFAULT_AS_OF)
    actual = money_queries.process_scheduled_payments(spark, any_bank)
    assert to_multiset(actual) == to_multiset(
        expected, "seq", "status", "reason", "card_balance"
    )


def daily_close_reports_the_payments_just_made(spark, any_bank, new_folder):
    reference = ReferenceBank(any_bank)
    status_counts = Counter(
        outcome["status"] for outcome in reference.collect(DEFAULT_AS_OF)
    )
    daily_rows = [
        row for row in reference.ledger.values() if row["created_at"] >= at(days=-1)
    ]
    assert collect_records(money_queries.daily_close(spark, any_bank)) == [
        dict(
            report_type="daily",
            total_amount=sum(row["amount"] or 0 for row in daily_rows),
            total_transactions=len(daily_rows),
            flagged_transactions=(
                sum(row["is_flagged"] is True for row in daily_rows)
                if daily_rows
                else None
            ),
            created_at=DEFAULT_AS_OF,
            payments_completed=status_counts["completed"],
            payments_failed=status_counts["failed"],
        )
    ]


def banking_day_equals_one_by_one(spark, any_bank, new_folder):
    reference = ReferenceBank(any_bank)
    initial_counts = {
        card_id: len(reference.history[card_id]) for card_id in reference.cards
    }
    for request in reference.requests("money_requests"):
        reference.money(request)
    cashback = Counter()
    for outcome in reference.cashback_run():
        cashback[outcome["card_id"]] += outcome["credit"]
    reference.collect(at(days=1))
    added_counts = {
        card_id: len(reference.history[card_id]) - initial_counts[card_id]
        for card_id in initial_counts
    }
    expected = Counter(
        (
            card_id,
            row["balance"],
            row["is_blocked"],
            added_counts[card_id],
            cashback[card_id],
        )
        for card_id, row in reference.cards.items()
    )
    assert to_multiset(day_queries.bank_day_run(spark, any_bank)) == expected


def cashback_run_equals_one_by_one(spark, any_bank, new_folder):
    reference = ReferenceBank(any_bank)
    expected = to_multiset(
        reference.cashback_run(), "seq", "card_id", "reason", "credit", "card_balance"
    )
    bank = services.cashback_run(spark, any_bank, new_folder())
    assert (
        to_multiset(bank["cashback_outcomes"].drop("card_blocked", "owner_id"))
        == expected
    )
    reference.assert_same_as(bank)


def service_equals_one_by_one(spark, any_bank, new_folder, job, request_type, columns):
    reference = ReferenceBank(any_bank)
    requests = reference.requests("service_requests", request_type=request_type)
    expected = map(getattr(reference, request_type), requests)
    bank = job(spark, any_bank, new_folder())
    assert to_multiset(bank["service_outcomes"], *columns) == to_multiset(
        expected, *columns
    )
    reference.assert_same_as(bank)


def replay_equals_one_by_one(spark, any_bank, new_folder):
    actual = service_queries.replay_all_requests(spark, any_bank)
    assert to_multiset(actual, "feed", *OUTCOME_COLUMNS) == to_multiset(
        ReferenceBank(any_bank).replay(), "feed", *OUTCOME_COLUMNS
    )


CHECKS = {
    "day": banking_day_equals_one_by_one,
    "replay": replay_equals_one_by_one,
    "transfers": transfers_equal_one_by_one,
    "atm": atm_calls_equal_one_by_one,
    "payments": scheduled_payments_equal_one_by_one,
    "close": daily_close_reports_the_payments_just_made,
    "cashback_run": cashback_run_equals_one_by_one,
} | {
    name: partial(
        service_equals_one_by_one, job=job, request_type=name, columns=columns
    )
    for name, job, columns in [
        ("cashback", services.apply_cashback, (*OUTCOME_COLUMNS, "credit")),
        ("estate", services.settle_estates, (*OUTCOME_COLUMNS, "credit")),
        ("loan", services.issue_loans, OUTCOME_COLUMNS),
        ("block", services.emergency_block, OUTCOME_COLUMNS[:4]),
        ("status", services.apply_status_updates, OUTCOME_COLUMNS),
    ]
}


def test_jobs_match_sequential_reference(spark, any_bank, new_folder, for_each):
    for_each(
        **{
            name: partial(check, spark, any_bank, new_folder)
            for name, check in CHECKS.items()
        }
    )


def test_verified_transfers_match_sequential_reference(spark, odd_bank):
    reference = ReferenceBank(odd_bank)
    transfers = reference.requests("money_requests", op_type="transfer")
    expected = [reference.transfer(request, verify_code=True) for request in transfers]
    assert any(outcome["reason"] == "invalid_otp" for outcome in expected)
    assert to_multiset(
        money_queries.verified_transfers(spark, odd_bank)
    ) == to_multiset(expected, *OUTCOME_COLUMNS[:4])


def test_replay_final_state_matches_sequential_reference(
    spark, as_if_large, make_bank, new_folder, for_each
):
    def check_replay(seed, **policy_overrides):
        bank_dir = make_bank(**EdgeCaseBankGenerator(seed).tables())
        policy = Policy(**policy_overrides)
        reference = ReferenceBank(bank_dir, policy)
        reference.replay()
        reference.assert_same_as(
            services.replay_all_requests(spark, bank_dir, new_folder(), policy)
        )

    overrides = dict(
        velocity_count=6, velocity_seconds=900, savings_percent=40, anomaly_history=2
    )
    for_each(
        standard=partial(check_replay, 2), unusual=partial(check_replay, 3, **overrides)
    )


def test_transfers_see_effects_of_earlier_transfers(spark, make_bank, new_folder):
    bank_dir = make_bank(
        cards=[
            card(10, 100),
            card(11),
            card(12),
            card(20, 90, limit_amount=100),
            card(21, 50),
            card(30, 100),
            card(31, card_type="savings", user_id=30),
        ],
        money_requests=[
            call(1, 10, 11, 80),
            call(2, 10, 11, 50),
            call(3, 10, 11, 20),
            call(4, 11, 12, 100),
            call(5, 21, 20, 10),
            call(6, 21, 20, 1),
            call(7, 21, 20, 1),
            call(8, 30, 12, 100),
        ],
    )
    bank = money.settle_transfers(spark, bank_dir, new_folder())
    rejections = collect_by_key(
        bank["money_outcomes"].filter("NOT accepted"), "seq", "reason"
    )
    assert rejections == {2: "blocked_or_insufficient", 7: "receiver_unavailable"}
    expected_balances = {10: 0, 11: 0, 12: 200, 20: 101, 21: 39, 30: -5, 31: 5}
    assert collect_by_key(bank.cards, "id", "balance") == expected_balances
    assert to_multiset(bank.cards.filter("is_blocked"), "id") == {(20,): 1}


def count_settlement_passes(caplog) -> int:
    return sum("settlement pass" in message for message in caplog.messages)


def test_rejection_propagates_through_long_chain_in_few_passes(
    spark, make_bank, caplog
):
    chain_length = 300_000
    bank_dir = make_bank(
        cards=[card(1, 99), *(card(n) for n in range(2, chain_length + 2))],
        money_requests=[
            call(n, n, n + 1, 100, requested_at=at(n))
            for n in range(1, chain_length + 1)
        ],
    )
    with caplog.at_level("INFO", "tallyhouse"):
        outcomes = money_queries.settle_transfers(spark, bank_dir)
    assert to_multiset(outcomes, "reason") == {
        ("blocked_or_insufficient",): chain_length
    }
    assert count_settlement_passes(caplog) < 12


def test_chains_sharing_only_a_passive_account_are_grouped_separately(
    spark, make_bank, new_folder, monkeypatch
):
    chains = [list(range(head, head + 40)) for head in (100, 200, 300)]
    merchant_card_id = 1
    transfers = [
        call(n, n, n + 1, 100, requested_at=at(n))
        for chain in chains
        for n in chain[:-1]
    ]
    purchases = [
        call(n, chain[0], merchant_card_id, 1, requested_at=at(n))
        for n, chain in enumerate(chains)
    ]
    cards = [card(n, 99 if n == chain[0] else 0) for chain in chains for n in chain]
    bank_dir = make_bank(
        cards=[card(merchant_card_id), *cards], money_requests=purchases + transfers
    )
    groups = []
    original_ordering = engine._in_walking_order

    def record_groups(df, size, *extra, per=engine.ADDRESS):
        if "stretch" in per:
            legs = df.filter("at IS NOT NULL")
            cards_per_group = aggregate(
                legs, per, "sort_array(collect_set(card_id)) AS cards"
            )
            groups.append(
                sorted(row["cards"] for row in collect_records(cards_per_group))
            )
        return original_ordering(df, size, *extra, per=per)

    monkeypatch.setattr(engine, "_in_walking_order", record_groups)
    transfers_equal_one_by_one(spark, bank_dir, new_folder)
    # The last card of each chain only receives funds, so it is passive like the merchant's card.
    assert groups[0] == [chain[:-1] for chain in chains]


def test_chained_velocity_blocks_converge_in_few_passes(
    spark, make_bank, new_folder, configure, caplog
):
    configure(engine.STRETCH_SETTING, 301)
    seqs = range(1, 1001)
    bank_dir = make_bank(
        cards=[card(n, MILLION) for n in range(1, 1002)],
        card_transactions=[
            entry(2 * n + k, n + 1, 1, at(n)) for n in seqs for k in (0, 1)
        ],
        money_requests=[call(n, n + 1, n, 10, requested_at=at(n)) for n in seqs],
    )
    with caplog.at_level("INFO", "tallyhouse"):
        transfers_equal_one_by_one(spark, bank_dir, new_folder)
    assert count_settlement_passes(caplog) < 12


def test_sliced_card_with_near_zero_balance_converges_in_few_passes(
    spark, as_if_large, make_bank, new_folder, caplog
):
    rng = random.Random(9)
    op_types = rng.choices(["deposit", "withdrawal", "withdrawal"], k=2000)
    requests = [
        call(n, 1, None, rng.randint(1, 999), op_type=op_type)
        for n, op_type in enumerate(op_types)
    ]
    bank_dir = make_bank(cards=[card(1)], money_requests=requests)
    with caplog.at_level("INFO", "tallyhouse"):
        atm_calls_equal_one_by_one(spark, bank_dir, new_folder)
    assert count_settlement_passes(caplog) < 25


@pytest.mark.parametrize("slice_rows", [8, 50_000])
def test_max_int64_amount_is_rejected_whether_or_not_receiver_is_sliced(
    spark, make_bank, new_folder, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    amounts = {n: 2**63 - 1 if n in (7, 8, 30) else 5 for n in range(2, 60)}
    bank_dir = make_bank(
        cards=[card(n, 100) for n in range(1, 60)],
        money_requests=[call(n, n, 1, amount) for n, amount in amounts.items()],
    )
    transfers_equal_one_by_one(spark, bank_dir, new_folder)


def test_inheritance_accumulates_through_long_chain_in_few_passes(
    spark, make_bank, caplog
):
    user_ids = range(1, 1001)
    bank_dir = make_bank(
        bank_users=[user(n, total_balance=7 if n == 1 else 0) for n in user_ids],
        cards=[card(n, 1) for n in user_ids],
        service_requests=[
            service(n, "estate", user_id=n, card_id=n + 1) for n in user_ids[:-1]
        ],
    )
    with caplog.at_level("INFO", "tallyhouse"):
        outcomes = service_queries.settle_estates(spark, bank_dir)
    assert collect_by_key(outcomes, "seq", "transferred") == {
        n: 6 + n for n in user_ids[:-1]
    }
    assert count_settlement_passes(caplog) < 20


def test_lockstep_scan_preserves_outcomes(
    spark, odd_bank, new_folder, configure, monkeypatch
):
    configure(engine.STRETCH_SETTING, 150)
    monkeypatch.setattr(engine, "PATIENCE", 0)
    replay_equals_one_by_one(spark, odd_bank, new_folder)


def test_settlement_recovers_from_lost_shuffle_and_cache_data(
    spark, odd_bank, new_folder, monkeypatch
):
    jsc = spark.sparkContext._jsc
    original_counted = engine.counted

    def count_and_simulate_executor_loss(*args, **kwargs):
        result = original_counted(*args, **kwargs)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd in jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return result

    monkeypatch.setattr(engine, "counted", count_and_simulate_executor_loss)
    transfers_equal_one_by_one(spark, odd_bank, new_folder)


def test_existing_transactions_count_towards_velocity_up_to_request_time(
    spark, make_bank
):
    offsets_by_card = {1: (-300, 0), 2: (-300.000001, 0), 3: (0, 0.000001)}
    bank_dir = make_bank(
        cards=[card(n, 10) for n in offsets_by_card],
        card_transactions=[
            entry(10 * n + index, n, 1, at(seconds), status="failed")
            for n, offsets in offsets_by_card.items()
            for index, seconds in enumerate(offsets)
        ],
        money_requests=[
            call(n, n, None, 5, op_type="deposit", requested_at=DEFAULT_AS_OF)
            for n in offsets_by_card
        ],
    )
    outcomes = money_queries.settle_atm(spark, bank_dir)
    assert collect_by_key(outcomes, "seq", "card_blocked") == {
        1: True,
        2: False,
        3: False,
    }


def test_blocked_card_accepts_only_deposits(spark, make_bank):
    bank_dir = make_bank(
        cards=[card(1, 10, is_blocked=True)],
        money_requests=[
            call(1, 1, None, 5, op_type="deposit"),
            call(2, 1, None, 5, op_type="withdrawal"),
            call(3, 1, None, -5, op_type="withdrawal"),
        ],
    )
    assert collect_by_key(
        money_queries.settle_atm(spark, bank_dir), "seq", "reason", "card_balance"
    ) == {
        1: (None, 15),
        2: ("blocked_or_insufficient", 15),
        3: ("invalid_amount", 15),
    }


def test_transient_peak_balance_grants_vip_but_transfer_between_own_cards_does_not(
    spark, make_bank, new_folder
):
    bank_dir = make_bank(
        bank_users=[user(1), user(2), user(3)],
        cards=[
            card(1, 800 * MILLION),
            card(2, 100 * MILLION),
            card(3, 800 * MILLION),
            card(4, user_id=3),
        ],
        money_requests=[
            call(1, 2, 1, 100 * MILLION),
            call(2, 1, 2, 100 * MILLION),
            call(3, 3, 4, 500 * MILLION),
        ],
    )
    bank = money.settle_transfers(spark, bank_dir, new_folder())
    assert collect_by_key(bank.users, "id", "is_vip") == {1: True, 2: False, 3: False}


def test_fourth_scheduled_payment_and_payment_from_collection_card_fail(
    spark, make_bank
):
    bank_dir = make_bank(
        cards=[card(1, 50), card(2, 100)],
        scheduled_payments=[
            *(make_due_payment(n, 2, 10) for n in range(1, 5)),
            make_due_payment(5, 1, 10),
        ],
    )
    outcomes = money_queries.process_scheduled_payments(spark, bank_dir).filter(
        "status = 'failed'"
    )
    assert collect_by_key(outcomes, "payment_id", "reason") == {
        4: "blocked_or_insufficient",
        5: "same_card",
    }


def test_sweeps_fill_many_savings_cards_in_order(
    spark, as_if_large, make_bank, new_folder
):
    savings_cards = [
        card(n, user_id=1, card_type="savings", limit_amount=12) for n in range(10, 60)
    ]
    savings_cards[1]["balance"] = 13
    bank_dir = make_bank(
        bank_users=[user(1)],
        cards=[card(1, 10_000), card(2), *savings_cards],
        money_requests=[
            call(0, 1, 13, 20),
            *(call(n, 1, 2, 100) for n in range(1, 20)),
        ],
    )
    reference = ReferenceBank(bank_dir)
    for request in reference.requests("money_requests"):
        reference.transfer(request)
    reference.assert_same_as(money.settle_transfers(spark, bank_dir, new_folder()))


def test_chained_estates_use_cached_total_until_a_card_is_updated(spark, make_bank):
    bank_dir = make_bank(
        bank_users=[user(1, total_balance=70), user(2, total_balance=None), user(3)],
        cards=[card(1, 999), card(2, 100), card(20, -30, user_id=2), card(3, None)],
        service_requests=[
            service(1, "estate", user_id=2, card_id=3),
            service(2, "estate", user_id=1, card_id=1),
            service(3, "estate", user_id=1, card_id=2),
            service(4, "estate", user_id=2, card_id=3),
            service(5, "estate", user_id=2, card_id=3),
            service(6, "estate", user_id=3, card_id=20),
        ],
    )
    outcomes = service_queries.settle_estates(spark, bank_dir)
    assert collect_by_key(outcomes, "seq", "reason", "transferred", "heir_balance") == {
        1: ("no_wealth", 0, 0),
        2: ("invalid_heir", 0, 999),
        3: (None, 70, 170),
        4: (None, 140, 140),
        5: ("no_wealth", 0, 140),
        6: (None, 140, 140),
    }


def test_cashback_is_truncated_per_transaction_and_stops_at_the_limit(spark, make_bank):
    bank_dir = make_bank(
        cards=[card(1, 0, limit_amount=1), card(2, 5, limit_amount=1)],
        card_transactions=[
            *(entry(n, 1, 199, at(-n)) for n in (1, 2, 3)),
            *(entry(n, 2, 99, at(-n)) for n in (4, 5)),
        ],
    )
    outcomes = service_queries.cashback_run(spark, bank_dir)
    assert collect_by_key(
        outcomes, "transaction_id", "reason", "credit", "card_balance"
    ) == {
        1: (None, 1, 1),
        2: (None, 1, 2),
        3: ("not_eligible", 0, 2),
        4: (None, 0, 5),
        5: ("not_eligible", 0, 5),
    }


def test_loan_due_date_is_clamped_to_month_end(spark, make_bank):
    request = service(0, "loan", user_id=1, card_id=1, amount=19)
    bank_dir = make_bank(cards=[card(1)], service_requests=[request])
    terms = collect_by_key(
        service_queries.issue_loans(spark, bank_dir), "seq", "repayment", "due_at"
    )
    assert terms == {0: (20, DEFAULT_AS_OF.replace(month=2, day=29))}
