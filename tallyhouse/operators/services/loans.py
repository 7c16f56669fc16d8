"""Loans: disbursed immediately and repaid with interest in one payment a calendar month later."""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import percent_of
from tallyhouse.operators.rules.accounts import is_over_limit
from tallyhouse.operators.services.credits import write_credits
from tallyhouse.operators.settlement.screening import IS_INVALID_AMOUNT
from tallyhouse.operators.views import with_card
from tallyhouse.plans.ordered import Timelines, number_rows, running_sum
from tallyhouse.plans.workspace import run_concurrently, materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes


def validate_loan_requests(
    requests: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Convert loan requests to operations, with terms if approved. Blocked cards are eligible."""
    reason_expr = f"""CASE WHEN {IS_INVALID_AMOUNT} THEN 'invalid_amount'
                      WHEN (card.user_id = user_id) IS NOT TRUE THEN 'not_owner' END"""
    interest_expr = percent_of("amount", policy.loan_interest_percent)
    return with_card(requests, cards).selectExpr(
        "seq",
        "requested_at",
        "'loan' AS action",
        "user_id",
        "card_id",
        "card",
        "amount",
        f"{reason_expr} AS reason",
        f"IF({reason_expr} IS NULL, amount + {interest_expr}, NULL) AS repayment",
        f"IF({reason_expr} IS NULL, requested_at + INTERVAL 1 MONTH, NULL) AS due_at",
    )


def build_loan_records(bank: Bank, outcomes: DataFrame) -> Changes:
    """Build a pending repayment and an audit log row for each approved loan."""
    approved = outcomes.filter("accepted AND action = 'loan'")
    (loans, loan_count), last_id = run_concurrently(
        bank.spark,
        lambda: number_rows(approved, ["requested_at", "seq"], "loan_no"),
        lambda: bank.last_id("scheduled_payments"),
    )
    repayments = loans.selectExpr(
        f"{last_id}L + loan_no AS id",
        "user_id",
        "card_id",
        "repayment AS amount",
        "due_at AS payment_date",
        "'pending' AS status",
    )
    audit_logs = loans.selectExpr(
        "concat('loan of ', amount, ' paid out') AS message",
        "requested_at AS created_at",
    )
    return Changes(
        append={"scheduled_payments": repayments, "audit_logs": audit_logs},
        last_ids={"scheduled_payments": last_id + loan_count},
    )


def issue_loans(
    bank: Bank, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Disburse loans in order. Loans are independent, so balances are running sums."""
    validated = validate_loan_requests(requests, bank.cards, policy).selectExpr(
        "*", "reason IS NULL AS accepted", "IF(reason IS NULL, amount, 0) AS credit"
    )
    card_timelines = Timelines.of(
        materialize(validated), ["card_id"], ["requested_at", "seq"]
    )
    over_limit_expr = (
        f"lent > 0 AND {is_over_limit('card.balance + lent', 'card.limit_amount')}"
    )
    outcomes = materialize(
        card_timelines.running(lent=running_sum("credit")).rows.selectExpr(
            "* EXCEPT (card, lent)",
            "card.user_id AS owner_id",
            "card.balance + lent AS card_balance",
            f"card.is_blocked OR {over_limit_expr} AS card_blocked",
        )
    )
    credit_changes, loan_records = run_concurrently(
        bank.spark,
        lambda: write_credits(bank, outcomes, policy),
        lambda: build_loan_records(bank, outcomes),
    )
    return (
        credit_changes + loan_records + Changes(append={"service_outcomes": outcomes})
    )
