"""Boundary cases for the reports and rules, with hand-computed expected values."""

from decimal import Decimal

import pytest

from tallyhouse import Bank, Policy
from tallyhouse.operators import reports as report_operators
from tallyhouse.operators.rules import fraud
from tallyhouse.queries import analytics, reports, rules
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tests.support.tables import (
    at,
    to_multiset,
    make_due_payment,
    card,
    change,
    entry,
    collect_by_key,
    get_physical_plan,
    user,
)


def test_failed_transfer_is_counted_but_adds_no_volume(spark, make_bank):
    bank_dir = make_bank(
        card_transactions=[entry(1, 1, 70, DEFAULT_AS_OF, status="failed")]
    )
    assert to_multiset(reports.daily_summary(spark, bank_dir)) == {
        (DEFAULT_AS_OF.date(), 1, 0, 0, 1, 0, 0): 1
    }


def test_mean_balance_is_truncated_toward_zero(spark, make_bank):
    cards = [card(1, -1), card(2, -2, is_blocked=True), card(3, -2, is_blocked=True)]
    usage = reports.card_usage(spark, make_bank(cards=cards))
    assert to_multiset(usage) == {("debit", 3, -5, -1, 2, Decimal("66.67")): 1}


def test_upcoming_payments_window_includes_both_bounds(spark, make_bank):
    due_dates = [at(-1), DEFAULT_AS_OF, at(days=7), at(1, days=7)]
    bank_dir = make_bank(
        bank_users=[user(1)],
        cards=[card(1, 50)],
        scheduled_payments=[
            make_due_payment(n, 1, 49 + n, payment_date=due_date)
            for n, due_date in enumerate(due_dates)
        ],
    )
    upcoming = collect_by_key(
        reports.upcoming_payments(spark, bank_dir), "id", "days_left", "fund_status"
    )
    assert upcoming == {1: (0, "Ready"), 2: (7, "Low Balance")}


def test_retention_risk_view_assigns_levels_at_boundaries(spark, make_bank):
    users = [
        user(0),
        *(user(days, last_active_at=at(days=-days)) for days in (19, 20, 60, 61)),
    ]
    report_operators.create_report_views(
        Bank.open(spark, make_bank(bank_users=users)), DEFAULT_AS_OF
    )
    assert collect_by_key(spark.table("retention_risk"), "id", "risk_level") == {
        0: "Active",
        19: "Active",
        20: "Medium Risk",
        60: "Medium Risk",
        61: "High Risk",
    }


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_bank):
    plan = get_physical_plan(reports.vip_customers(spark, sample_bank))
    assert "ReadSchema: struct<from_card_id:bigint>" in plan
    assert "EqualTo(status,active)" in plan


def test_velocity_includes_the_boundary_and_breaks_ties_by_id(spark, make_bank):
    offsets_by_card = {
        1: (0, 150, 300),
        2: (0, 150, 301),
        3: (0, 0, 0),
        None: (0, 0, 0),
    }
    ledger = [
        entry(10 * (sender or 0) + n, sender, 5, at(seconds))
        for sender, offsets in offsets_by_card.items()
        for n, seconds in enumerate(offsets)
    ]
    hits = rules.velocity_check(
        spark, make_bank(cards=[card(1)], card_transactions=ledger)
    )
    assert collect_by_key(hits, "transaction_id", "user_id") == {12: 1, 32: None}


def test_anomaly_requires_amount_strictly_above_ten_times_truncated_mean(
    spark, make_bank
):
    amounts_by_card = {
        1: (10, 11, 101),
        2: (10, 11, 100),
        3: (1, *[None] * 10, 999),
        4: (-5, 0, 999),
    }
    ledger = [
        entry(100 * sender + n, sender, amount, at(hours=n))
        for sender, history in amounts_by_card.items()
        for n, amount in enumerate(history)
    ]
    hits = rules.flag_anomalies(spark, make_bank(card_transactions=ledger))
    assert to_multiset(hits) == {(102, 1, 101, 10): 1}


def test_large_amount_from_unknown_card_opens_no_case(spark, make_bank):
    transfers = [(1, 150_000_000), (9, 150_000_000), (1, 149_999_999)]
    ledger = [
        entry(n, sender, amount, DEFAULT_AS_OF)
        for n, (sender, amount) in enumerate(transfers)
    ]
    hits = rules.flag_large(spark, make_bank(cards=[card(1)], card_transactions=ledger))
    assert collect_by_key(hits, "transaction_id", "case_status") == {
        0: "pending",
        1: None,
    }


def test_fraud_rules_follow_policy_and_unknown_rules_raise(spark, make_bank):
    bank_dir = make_bank(
        card_transactions=[entry(1, 1, 4, at(0)), entry(2, 1, 9, at(600))]
    )
    ledger = Bank.open(spark, bank_dir).ledger
    strict_policy = Policy(
        large_amount=9, velocity_count=2, velocity_seconds=600, anomaly_factor=2
    )
    rule_flags = collect_by_key(
        fraud.judge(ledger, strict_policy),
        "id",
        "large_hit",
        "velocity_hit",
        "anomaly_hit",
    )
    assert rule_flags == {1: (False, False, False), 2: (True, True, True)}
    with pytest.raises(ValueError, match="unknown rules"):
        fraud.judge(ledger, rules=("speed",))


def test_only_a_delete_clears_a_block(spark, make_bank):
    bank_dir = make_bank(
        cards=[card(1), card(2, is_blocked=True), card(3), card(4, 9, limit_amount=5)],
        card_changes=[
            change(1, 1, balance=6, limit_amount=5),
            change(2, 1, balance=1, limit_amount=5, is_blocked=False),
            change(3, 2),
            change(4, 2, balance=1),
            change(5, 3),
        ],
    )
    merged = rules.merge_card_changes(spark, bank_dir)
    assert collect_by_key(merged, "id", "is_blocked") == {1: True, 2: False, 4: False}


def test_deleting_last_card_zeroes_owner_total_and_leaves_other_totals_stale(
    spark, make_bank
):
    bank_dir = make_bank(
        bank_users=[user(1, total_balance=8), user(2, total_balance=8)],
        cards=[card(1, 5), card(2, 5)],
        card_changes=[change(1, 1)],
    )
    assert collect_by_key(
        rules.refresh_totals(spark, bank_dir), "user_id", "total_balance"
    ) == {1: 0, 2: 8}


def test_percentile_preserves_int64_precision(spark, make_bank):
    bank_dir = make_bank(card_transactions=[entry(1, 1, 2**62 + 1, DEFAULT_AS_OF)])
    assert to_multiset(analytics.approx_amount_percentiles(spark, bank_dir), "p50") == {
        (2**62 + 1,): 1
    }


def test_mean_is_exact_when_sum_exceeds_int64(spark, make_bank):
    ledger = [entry(n, 1, 5 * 10**18, at(hours=n)) for n in range(3)]
    evaluated = fraud.judge(
        Bank.open(spark, make_bank(card_transactions=ledger)).ledger
    )
    assert collect_by_key(evaluated, "id", "recent_mean") == {
        0: None,
        1: 5 * 10**18,
        2: 5 * 10**18,
    }
