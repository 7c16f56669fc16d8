"""Minimal input tables and hand-computed expected rows for each report and analysis.

All names, phone numbers and email addresses are synthetic.
"""

from collections import Counter
from datetime import date
from functools import partial

from tallyhouse.queries import analytics, investigations, money, reports, rules
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tests.support.odd_bank import MILLION
from tests.support.tables import (
    at,
    to_multiset,
    make_due_payment,
    call,
    card,
    change,
    entry,
    get_physical_plan,
    user,
)

JOINED, ISSUED = at(days=-400), at(days=-300)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
EXAMPLES = []


def register_example(query, *expected_rows, **tables):
    EXAMPLES.append((query, expected_rows, tables))


def case(transaction_id, reason="review", **fields):
    return dict(transaction_id=transaction_id, reason=reason, status="pending") | fields


def block(user_id, blocked_at=DEFAULT_AS_OF):
    return dict(user_id=user_id, reason="lost", blocked_at=blocked_at)


register_example(
    money.screen_transfers,
    (1, True, None),
    (2, True, None),
    (3, False, "same_card"),
    (4, False, "invalid_amount"),
    (5, False, "unknown_card"),
    (6, False, "blocked_or_insufficient"),
    (7, False, "blocked_or_insufficient"),
    (8, False, "receiver_unavailable"),
    cards=[card(1, 100), card(2, None, limit_amount=1), card(3, 900, is_blocked=True)],
    money_requests=[
        *[call(1, 1, 2, 100)] * 2,
        call(2, 1, 2, 100),
        call(3, 9, 9, 0),
        call(4, None, None, 0),
        call(5, 9, 3, 1),
        call(6, 2, 3, 1),
        call(7, 3, 1, 1),
        call(8, 1, 3, 1),
        call(9, 1, None, 1, op_type="deposit"),
    ],
)
register_example(
    rules.sweep_savings,
    (1, 2, 0, -2),
    (2, 0, 0, 0),
    (3, 5, 7, 12),
    (4, 0, 0, 0),
    cards=[
        card(1, None, is_blocked=True),
        card(2, user_id=1, card_type="savings", is_blocked=True),
        card(3, 10, user_id=1, card_type="savings"),
        card(4, user_id=1, card_type="savings"),
    ],
    card_transactions=[
        *(entry(n, 1, 39, DEFAULT_AS_OF) for n in (1, 2)),
        entry(3, 3, 100, DEFAULT_AS_OF),
        entry(4, 1, 900, DEFAULT_AS_OF, status="failed"),
        entry(5, 1, 900, DEFAULT_AS_OF, transaction_type="withdrawal"),
    ],
)
register_example(
    rules.welcome_logs,
    (1, "Welcome Bonus is ready for new user:  Ann "),
    (2, "Welcome Bonus is ready for new user: "),
    (3, None),
    bank_users=[
        user(1, name=" Ann ", status="blocked"),
        user(2, name=""),
        user(3, name=None),
    ],
)
register_example(
    rules.card_version_history,
    (1, 1, 1, None, False, ISSUED, at(2)),
    (1, 2, 1, None, False, at(3), at(4)),
    (1, 3, 2, None, None, at(4), None),
    cards=[card(1)],
    card_changes=[
        change(1, 1, user_id=1, is_blocked=False, balance=7),
        change(2, 1),
        change(3, 1, user_id=1, is_blocked=False),
        *[change(4, 1, user_id=2)] * 2,
    ],
)
register_example(
    rules.request_card_state,
    (1, None, "open", 1, 50),
    (2, 2, "blocked", 7, None),
    (3, 3, "missing", None, None),
    (4, None, "missing", None, None),
    cards=[card(1, 50)],
    card_changes=[change(2, 1, user_id=7, is_blocked=True), change(3, 1)],
    money_requests=[
        call(n, 1 if n < 4 else None, 2, 5, requested_at=at(n)) for n in (1, 2, 3, 4)
    ],
)
register_example(
    rules.fraud_rule_scorecard,
    (JANUARY, "large", 2, 1, 2, 0.5, 0.5),
    (JANUARY, "velocity", 1, 1, 2, 1.0, 0.5),
    (JANUARY, "anomaly", 0, 0, 2, None, 0.0),
    card_transactions=[
        entry(1, 1, 150 * MILLION, at(1), is_flagged=True),
        entry(2, 1, 150 * MILLION, at(2)),
        entry(3, 1, 5, at(3), is_flagged=True),
    ],
)
register_example(
    reports.due_payments,
    (1, 9, None),
    (2, None, -5),
    scheduled_payments=[
        make_due_payment(1, 9, None),
        make_due_payment(2, None, -5, payment_date=JOINED),
        make_due_payment(3, 1, 5, payment_date=at(1e-6)),
        make_due_payment(4, 1, 5, status="failed"),
    ],
)
register_example(
    reports.user_financial_status,
    (1, "User 1", "active", False, 2, 30, JOINED),
    (2, "User 1", None, None, 0, 0, JOINED),
    bank_users=[
        user(1, total_balance=99),
        user(2, name="User 1", status=None, is_vip=None),
    ],
    cards=[card(1, 30, is_blocked=True), card(5, None, user_id=1), card(6, 8)],
)
register_example(
    reports.blocked_user_details,
    *[(1, "User 1", "lost", DEFAULT_AS_OF, None)] * 2,
    bank_users=[
        user(1, status="blocked", total_balance=None),
        user(2, status="blocked"),
        user(3),
    ],
    cards=[card(1, 30)],
    blocked_users=[block(1), block(1), block(3), block(4)],
)
register_example(
    reports.active_loans,
    (1, "User 2", None, DEFAULT_AS_OF, "pending"),
    (2, "User 1", -5, DEFAULT_AS_OF, "failed"),
    bank_users=[user(1), user(2, status="blocked")],
    scheduled_payments=[
        make_due_payment(1, 1, None, user_id=2),
        make_due_payment(2, 1, -5, status="failed"),
        make_due_payment(3, 1, 5, status="completed"),
        make_due_payment(4, 9, 5),
    ],
)
register_example(
    reports.user_monitoring,
    (1, "User 1", "active", "VIP", 2, 0, None),
    (2, "User 2", "blocked", "Standard", 0, 0, DEFAULT_AS_OF),
    bank_users=[
        user(1, is_vip=True),
        user(2, is_vip=None, status="blocked", last_active_at=DEFAULT_AS_OF),
    ],
    blocked_users=[block(1), block(1), block(9)],
)
register_example(
    analytics.card_statements,
    (1, 4, "credit", at(-1), 100, 100),
    (1, 1, "debit", DEFAULT_AS_OF, -30, 70),
    (1, 1, "credit", DEFAULT_AS_OF, 30, 100),
    (1, 2, "debit", DEFAULT_AS_OF, -5, 95),
    cards=[card(1, 999)],
    card_transactions=[
        entry(1, 1, 30, DEFAULT_AS_OF, to_card_id=1),
        entry(2, 1, 5, DEFAULT_AS_OF, to_card_id=9),
        entry(3, 1, 5, DEFAULT_AS_OF, transaction_type="refund"),
        entry(4, 1, 100, at(-1), transaction_type="deposit"),
    ],
)
register_example(
    analytics.turnover_rollup,
    (3, JANUARY, "debit", "transfer", 2, 5, 1, 1),
    (3, JANUARY, None, "transfer", 1, 0, 0, 1),
    (2, JANUARY, "debit", None, 2, 5, 1, 1),
    (2, JANUARY, None, None, 1, 0, 0, 1),
    (1, JANUARY, None, None, 3, 5, 1, 2),
    (0, None, None, None, 3, 5, 1, 2),
    cards=[card(1)],
    card_transactions=[
        entry(1, 1, 5, DEFAULT_AS_OF),
        entry(2, 1, 70, DEFAULT_AS_OF, status="failed", is_flagged=True),
        entry(3, 9, None, DEFAULT_AS_OF),
    ],
)
register_example(
    analytics.customer_profile,
    (1, 2, -4, 5, 12, at(9), 1, 2, 1),
    (3, 0, 0, 0, 0, None, 0, 0, 0),
    bank_users=[user(1), user(3)],
    cards=[card(1, -4), card(2, None, user_id=1)],
    card_transactions=[
        entry(1, 1, 5, DEFAULT_AS_OF, to_card_id=2),
        entry(2, 9, 7, at(99), to_card_id=1),
        entry(3, 2, 70, at(9), status="failed"),
    ],
    scheduled_payments=[
        make_due_payment(1, 1, 3),
        make_due_payment(2, 1, -2, status="failed"),
    ],
    fraud_cases=[case(77, user_id=1)] * 2,
    blocked_users=[block(1)],
)
register_example(
    analytics.balance_cache_drift,
    (2, None, 0, None, False),
    (3, 0, 0, 0, True),
    (4, 0, 900 * MILLION, -900 * MILLION, True),
    bank_users=[
        user(1, total_balance=5),
        user(2, total_balance=None),
        user(3),
        user(4),
    ],
    cards=[card(1, 5), card(4, 900 * MILLION)],
    vip_users=[dict(user_id=3, reason="listed")],
)
register_example(
    analytics.retention_cohorts,
    (JANUARY, DECEMBER, 1, 2, 0.5),
    bank_users=[user(1, created_at=DEFAULT_AS_OF), user(2, created_at=DEFAULT_AS_OF)],
    cards=[card(1)],
    card_transactions=[
        *(entry(n, 1, 5, at(days=-31)) for n in (1, 2)),
        entry(3, 1, 5, DEFAULT_AS_OF, status="failed"),
    ],
)
register_example(
    analytics.deposit_concentration,
    (1, 1, 9, 9, 9, 9),
    (34, 1, 0, 0, 0, 9),
    (67, 1, -2, -2, -2, 7),
    bank_users=[user(1), user(2), user(3)],
    cards=[card(1, -2), card(3, 9), card(4, 99)],
)
register_example(
    analytics.top_counterparties,
    (1, 1, 5, 2, 8),
    (1, 2, 2, 1, 4),
    (1, 3, 3, 1, 4),
    cards=[*map(card, range(1, 6)), card(6, user_id=1)],
    card_transactions=[
        entry(n, 1, 4, DEFAULT_AS_OF, to_card_id=receiver_id)
        for n, receiver_id in enumerate([4, 3, 2, 5, 5, 6, 6, 6, 9])
    ],
)
register_example(
    analytics.duplicate_customers,
    *((n, 1, 3) for n in (1, 2, 3)),
    *((n, n, 1) for n in (4, 5)),
    bank_users=[
        user(1, phone_number="+998 00 000-00-01"),
        user(2, phone_number="000000001", email=" A@bank.example"),
        user(3, email="a@BANK.example"),
        *(user(n, phone_number="998", email=" ") for n in (4, 5)),
    ],
)
register_example(
    analytics.debt_aging,
    (1, 1, 2 + 4, 8 + 16, 32 + 64, 128, 255, at(days=-91)),
    bank_users=[user(1)],
    scheduled_payments=[
        make_due_payment(n, 1, 2**n, payment_date=at(days=-days_overdue))
        for n, days_overdue in enumerate([0, 1, 30, 31, 60, 61, 90, 91])
    ]
    + [make_due_payment(20, 1, -5, payment_date=JOINED), make_due_payment(21, 9, 5)],
)
register_example(
    analytics.payment_shortfall,
    (2, 1, 60, 50, 10),
    (1, 1, 61, 50, 11),
    (4, 2, 5, 0, 5),
    cards=[card(1, 50), card(2, 50, is_blocked=True)],
    scheduled_payments=[
        make_due_payment(1, 1, 1, payment_date=at(days=7)),
        make_due_payment(2, 1, 60, payment_date=JOINED),
        make_due_payment(3, 1, 1, payment_date=at(1, days=7)),
        make_due_payment(4, 2, 5),
    ],
)
register_example(
    analytics.payment_ledger_reconciliation,
    (2, 5, 1, 2, 7, "matched"),
    (2, 5, 2, 1, None, "payment_only"),
    (2, 6, 1, None, 8, "ledger_only"),
    scheduled_payments=[
        make_due_payment(n, 2, 5, status="completed", payment_date=at(-n))
        for n in (1, 2)
    ],
    card_transactions=[
        entry(7, 2, 5, JOINED, to_card_id=1),
        entry(8, 2, 6, DEFAULT_AS_OF, to_card_id=1),
        entry(9, 2, 5, DEFAULT_AS_OF, to_card_id=3),
    ],
)
register_example(
    analytics.limit_warnings,
    (1, 1, 10, 11, False),
    (3, 3, -1, 1, True),
    cards=[
        *(
            card(n, balance, limit_amount=10)
            for n, balance in ((1, 0), (2, 0), (3, 11))
        ),
        card(4, 99),
        card(5, 99, is_blocked=True),
    ],
    money_requests=[
        call(1, 4, 1, 6),
        call(2, 4, 2, 10),
        call(3, 5, 2, 50),
        call(4, 9, 2, 50),
        call(5, 3, None, 1, op_type="deposit"),
    ],
    scheduled_payments=[make_due_payment(1, 4, 5), make_due_payment(2, 5, 50)],
)
register_example(
    analytics.dormant_cards,
    (1, 1, 5, at(days=-90), 90),
    (3, 3, 5, None, 300),
    cards=[card(1, 5), card(2, 5), card(3, 5), card(4), card(5, 5, is_blocked=True)],
    card_transactions=[
        entry(1, 1, 1, at(days=-90)),
        entry(2, 1, 1, DEFAULT_AS_OF, status="failed"),
        entry(3, 2, 1, at(days=-89), to_card_id=3),
    ],
)
register_example(
    investigations.split_large_transfers,
    (2, 1, at(days=1), 2, 150 * MILLION),
    cards=[card(1), card(2, user_id=1)],
    card_transactions=[
        entry(1, 1, 135 * MILLION, DEFAULT_AS_OF),
        entry(2, 2, 15 * MILLION, at(days=1)),
        entry(3, 1, 134 * MILLION, at(1, days=1)),
        entry(4, 1, 150 * MILLION, at(2, days=1)),
        entry(5, 1, 15 * MILLION - 1, at(3, days=1)),
    ],
)
register_example(
    investigations.double_postings,
    (2, 1, 1, 1, 5),
    (3, 2, 1, 1, 5),
    card_transactions=[
        *(
            entry(n, 1, 5, at(seconds))
            for n, seconds in enumerate([0, 300, 600, 901], start=1)
        ),
        entry(5, 1, 5, DEFAULT_AS_OF, to_card_id=2),
    ],
)
register_example(
    investigations.activity_after_block,
    (2, 1, 5, at(2), at(2), 1),
    (3, 1, 5, at(3), at(2.5), 2),
    cards=[card(1)],
    blocked_users=[block(1, at(2)), block(1, at(2)), block(1, at(2.5))],
    card_transactions=[
        *(entry(n, 1, 5, at(n)) for n in (1, 2, 3)),
        entry(4, 1, 5, at(4), transaction_type="deposit"),
    ],
)
register_example(
    investigations.fraud_case_gaps,
    (2, "case_without_flag", 2, 5),
    (3, "flag_without_case", 0, 5),
    (4, "unknown_sender", 1, 5),
    (9, "unknown_transaction", 1, None),
    bank_users=[user(1)],
    cards=[card(1), card(2)],
    card_transactions=[
        entry(n, 1 + (n > 1), 5, DEFAULT_AS_OF, is_flagged=flag)
        for n, flag in enumerate([True, None, True, True, False], start=1)
    ],
    fraud_cases=[case(n) for n in (1, 2, 2, 4, 9)],
)
register_example(
    investigations.transaction_audit_trail,
    (1, 5, "['B', 'a']", "['z', 'b', 'b', 'a']"),
    (2, 5, "[]", "[]"),
    card_transactions=[
        entry(n, 1, 5, DEFAULT_AS_OF, is_flagged=n == 2) for n in (1, 2, 3)
    ],
    fraud_cases=[case(1, reason) for reason in "aBa"],
    audit_logs=[
        dict(transaction_id=n, message=message, created_at=created_at)
        for n in (1, 3)
        for message, created_at in [
            ("a", None),
            ("b", DEFAULT_AS_OF),
            ("b", DEFAULT_AS_OF),
            ("z", JOINED),
            (None, DEFAULT_AS_OF),
        ]
    ],
)


def test_queries_return_expected_rows(spark, make_bank, for_each):
    def assert_query_result(query, expected_rows, tables):
        assert to_multiset(query(spark, make_bank(**tables))) == Counter(expected_rows)

    for_each(
        **{
            example[0].__name__: partial(assert_query_result, *example)
            for example in EXAMPLES
        }
    )


def test_fraud_case_gaps_filters_with_semi_join_before_outer_join(spark, sample_bank):
    plan = get_physical_plan(investigations.fraud_case_gaps(spark, sample_bank))
    assert (
        "LeftSemi, BuildRight" in plan.partition("FullOuter")[2].partition("Union")[2]
    )
