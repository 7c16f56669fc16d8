"""Analyses of scheduled payments."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import calendar_days_between, timestamp_literal
from tallyhouse.functions.money import total
from tallyhouse.operators.views import IS_SUCCESSFUL_TRANSFER, IS_UNPAID
from tallyhouse.plans.ordered import Timelines, running_last, running_sum
from tallyhouse.plans.relations import aggregate, union_by_name
from tallyhouse.policy import DEFAULT_POLICY, Policy

# Aging buckets: output column -> condition on days overdue.
_AGE_BANDS = {
    "not_overdue": "<= 0",
    "days_1_30": "BETWEEN 1 AND 30",
    "days_31_60": "BETWEEN 31 AND 60",
    "days_61_90": "BETWEEN 61 AND 90",
    "days_over_90": "> 90",
}


def debt_aging(payments: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Sum unpaid amounts for each debtor in ``users``, bucketed by calendar days overdue."""
    age = calendar_days_between("payment_date", timestamp_literal(as_of))
    debts = aggregate(
        payments.filter(f"{IS_UNPAID} AND amount > 0"),
        ["user_id"],
        *(
            f"{total('amount', f'{age} {condition}')} AS {name}"
            for name, condition in _AGE_BANDS.items()
        ),
        "sum(amount) AS total_due",
        "min(payment_date) AS oldest_due_at",
    )
    return debts.join(users.selectExpr("id AS user_id"), "user_id")


def payment_shortfall(
    payments: DataFrame, cards: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute the card's cumulative shortfall at each pending payment due within ``days``."""
    horizon = f"{timestamp_literal(as_of)} + INTERVAL {days} DAYS"
    pending = payments.filter(
        f"status = 'pending' AND amount > 0 AND card_id IS NOT NULL AND payment_date <= {horizon}"
    )
    funds = cards.selectExpr(
        "id AS card_id", "IF(is_blocked, 0, greatest(balance, 0)) AS funds"
    )
    # The funds row has a null payment date, so it sorts first for its card.
    timelines = Timelines.of(
        union_by_name(pending, funds), ["card_id"], ["payment_date", "id"]
    ).running(cumulative_due=running_sum("amount"), available=running_last("funds"))
    return timelines.rows.filter("id IS NOT NULL AND available IS NOT NULL").selectExpr(
        "id AS payment_id",
        "card_id",
        "cumulative_due",
        "available",
        "greatest(cumulative_due - available, 0) AS shortfall",
    )


def payment_ledger_reconciliation(
    payments: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile completed payments with transfers to the collection card, keeping unmatched rows.

    For each card and amount, the n-th payment is matched to the n-th transfer.
    """
    is_collection = (
        f"{IS_SUCCESSFUL_TRANSFER} AND to_card_id = {policy.collection_card_id}"
    )
    entries = union_by_name(
        payments.filter("status = 'completed'").selectExpr(
            "true AS is_payment", "card_id", "amount", "payment_date AS at", "id"
        ),
        ledger.filter(is_collection).selectExpr(
            "false AS is_payment",
            "from_card_id AS card_id",
            "amount",
            "created_at AS at",
            "id",
        ),
    ).filter("card_id IS NOT NULL AND amount IS NOT NULL")
    timelines = Timelines.of(entries, ["card_id", "amount", "is_payment"], ["at", "id"])
    pairs = aggregate(
        timelines.running(pair_no=running_sum("1")).rows,
        ["card_id", "amount", "pair_no"],
        "max(IF(is_payment, id, NULL)) AS payment_id",
        "max(IF(is_payment, NULL, id)) AS transaction_id",
    )
    return pairs.selectExpr(
        "*",
        """CASE WHEN payment_id IS NULL THEN 'ledger_only'
                WHEN transaction_id IS NULL THEN 'payment_only'
                ELSE 'matched' END AS outcome""",
    )
