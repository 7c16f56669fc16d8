"""Standard reports over a bank snapshot, and persisted daily, weekly and monthly reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import calendar_days_between, day_of, timestamp_literal
from tallyhouse.functions.money import percentage, total, truncated_mean
from tallyhouse.operators.views import IS_SUCCESSFUL, IS_UNPAID, users_with_holdings
from tallyhouse.plans.relations import aggregate
from tallyhouse.sources.bank import Bank, Changes, conform_to_schema
from tallyhouse.sources.schemas import SCHEMAS

# Lookback interval from ``as_of`` for each type of period report.
REPORT_PERIODS = {"daily": "1 DAY", "weekly": "7 DAYS", "monthly": "1 MONTH"}
_MAX_PERIOD_DAYS = {"daily": 1, "weekly": 7, "monthly": 31}


def user_financial_status(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each customer's card count and live balance, ignoring the cached total."""
    return users_with_holdings(users, cards).selectExpr(
        "user_id",
        "name",
        "status AS user_status",
        "is_vip",
        "total_cards",
        "live_balance AS total_balance",
        "created_at AS registration_date",
    )


def flagged_transactions(ledger: DataFrame) -> DataFrame:
    """Return flagged transactions with the columns used in the fraud report."""
    flagged = ledger.filter("is_flagged")
    return flagged.selectExpr(
        "id AS transaction_id", "from_card_id", "amount", "created_at"
    )


def case_findings(cases: DataFrame) -> DataFrame:
    """Return fraud cases with the columns used in the fraud report."""
    return cases.selectExpr(
        "transaction_id", "reason AS fraud_reason", "status AS investigation_status"
    )


def with_sender_details(
    matches: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the sending card's owner to flagged transactions that were matched with a case."""
    return (
        matches.join(
            cards.selectExpr("id AS from_card_id", "user_id AS sender_id"),
            "from_card_id",
        )
        .join(users.selectExpr("id AS sender_id", "name AS sender_name"), "sender_id")
        .selectExpr(
            "transaction_id",
            "from_card_id",
            "sender_id",
            "sender_name",
            "amount",
            "created_at",
            "fraud_reason",
            "investigation_status",
        )
    )


def fraudulent_activities(
    ledger: DataFrame, cards: DataFrame, users: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return one row per fraud case on a flagged transaction sent by a known customer."""
    matches = flagged_transactions(ledger).join(case_findings(cases), "transaction_id")
    return with_sender_details(matches, cards, users)


def daily_summary(ledger: DataFrame) -> DataFrame:
    """Aggregate transactions by calendar day. Only the volume is limited to successful rows."""
    return aggregate(
        ledger,
        [f"{day_of('created_at')} AS operation_date"],
        "count(*) AS total_transactions_count",
        f"{total('amount', IS_SUCCESSFUL)} AS successful_volume",
        "count_if(is_flagged) AS flagged_count",
        "count_if(transaction_type = 'transfer') AS transfer_count",
        "count_if(transaction_type = 'withdrawal') AS withdrawal_count",
        "count_if(transaction_type = 'deposit') AS deposit_count",
    )


def blocked_user_details(users: DataFrame, block_events: DataFrame) -> DataFrame:
    """Return all block events for currently blocked customers, with their cached total balance."""
    blocked = users.filter("status = 'blocked'")
    return blocked.join(
        block_events.withColumnRenamed("user_id", "id"), "id"
    ).selectExpr(
        "id",
        "name",
        "reason AS block_reason",
        "blocked_at",
        "total_balance AS frozen_funds",
    )


def active_loans(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return all unpaid scheduled payments with their debtors, including non-loan payments."""
    debts = payments.filter(IS_UNPAID).join(
        users.selectExpr("id AS user_id", "name"), "user_id"
    )
    return debts.selectExpr(
        "id AS payment_id",
        "name AS debtor_name",
        "amount AS due_amount",
        "payment_date",
        "status AS payment_status",
    )


def card_usage(cards: DataFrame) -> DataFrame:
    """Aggregate card counts, balances and block rate by card type."""
    return aggregate(
        cards,
        ["card_type"],
        "count(*) AS total_cards",
        f"{total('balance')} AS total_balance_on_cards",
        f"coalesce({truncated_mean('balance')}, 0) AS average_balance",
        "count_if(is_blocked) AS blocked_cards_count",
        f"{percentage('count_if(is_blocked)', 'count(*)')} AS block_rate_percentage",
    )


def vip_customers(users: DataFrame, cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return active VIPs with their outgoing transaction count across all their cards."""
    vips = users.filter("is_vip AND status = 'active'")
    counts_by_card = aggregate(ledger, ["from_card_id AS id"], "count(*) AS uses")
    counts_by_owner = aggregate(
        counts_by_card.join(cards, "id"), ["user_id AS id"], "sum(uses) AS uses"
    )
    return vips.join(counts_by_owner, "id", "left").selectExpr(
        "id",
        "name",
        "phone_number",
        "total_balance",
        "last_active_at",
        "coalesce(uses, 0) AS total_tx_count",
    )


def upcoming_payments(
    payments: DataFrame,
    users: DataFrame,
    cards: DataFrame,
    as_of: datetime,
    days: int = 7,
) -> DataFrame:
    """Return pending payments due within ``days``.

    Each payment is checked against its card's balance independently of the others.
    """
    as_of_sql = timestamp_literal(as_of)
    is_due_soon = (
        f"payment_date BETWEEN {as_of_sql} AND {as_of_sql} + INTERVAL {days} DAYS"
    )
    return (
        payments.filter(f"status = 'pending' AND {is_due_soon}")
        .join(users.selectExpr("id AS user_id", "name"), "user_id")
        .join(cards.selectExpr("id AS card_id", "balance"), "card_id")
        .selectExpr(
            "id",
            "name",
            "amount",
            "payment_date",
            f"{calendar_days_between(as_of_sql, 'payment_date')} AS days_left",
            "IF(balance >= amount, 'Ready', 'Low Balance') AS fund_status",
        )
    )


def count_blocks_per_user(block_events: DataFrame) -> DataFrame:
    """Count block events per ``user_id`` as ``block_count``."""
    return aggregate(block_events, ["user_id"], "count(*) AS block_count")


def user_monitoring(users: DataFrame, block_events: DataFrame) -> DataFrame:
    """Return each customer's membership level and number of past blocks."""
    block_counts = count_blocks_per_user(block_events).withColumnRenamed(
        "user_id", "id"
    )
    return users.join(block_counts, "id", "left").selectExpr(
        "id",
        "name",
        "status",
        "IF(is_vip, 'VIP', 'Standard') AS membership",
        "coalesce(block_count, 0) AS block_count",
        "total_balance",
        "last_active_at",
    )


def retention_risk(
    users: DataFrame,
    as_of: datetime,
    medium_from_days: int = 20,
    high_after_days: int = 60,
) -> DataFrame:
    """Classify active customers' churn risk by calendar days since their last activity."""
    inactive_days = calendar_days_between("last_active_at", timestamp_literal(as_of))
    return users.filter("status = 'active'").selectExpr(
        "id",
        "name",
        "total_balance",
        "last_active_at",
        f"{inactive_days} AS inactive_days",
        f"""CASE WHEN {inactive_days} > {high_after_days} THEN 'High Risk'
                 WHEN {inactive_days} >= {medium_from_days} THEN 'Medium Risk'
                 ELSE 'Active' END AS risk_level""",
    )


def build_standard_reports(bank: Bank, as_of: datetime) -> dict[str, DataFrame]:
    """Build all ten standard reports from one snapshot, keyed by name."""
    users = bank.users
    cards = bank.cards
    ledger = bank.ledger
    payments = bank.payments
    return {
        "user_financial_status": user_financial_status(users, cards),
        "fraudulent_activities": fraudulent_activities(
            ledger, cards, users, bank["fraud_cases"]
        ),
        "daily_summary": daily_summary(ledger),
        "blocked_user_details": blocked_user_details(users, bank["blocked_users"]),
        "active_loans": active_loans(payments, users),
        "card_usage": card_usage(cards),
        "vip_customers": vip_customers(users, cards, ledger),
        "upcoming_payments": upcoming_payments(payments, users, cards, as_of),
        "user_monitoring": user_monitoring(users, bank["blocked_users"]),
        "retention_risk": retention_risk(users, as_of),
    }


def create_report_views(bank: Bank, as_of: datetime) -> None:
    """Register the standard reports as temporary views, which are recomputed on every query."""
    for name, report in build_standard_reports(bank, as_of).items():
        report.createOrReplaceTempView(name)


def active_cards(cards: DataFrame) -> DataFrame:
    """Return the ids of unblocked cards and their owners."""
    return cards.filter("NOT is_blocked").selectExpr("id", "user_id")


def due_payments(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Return pending payments due for collection at ``as_of``. Failed payments are not retried."""
    due = payments.filter(
        f"status = 'pending' AND payment_date <= {timestamp_literal(as_of)}"
    )
    return due.selectExpr("id", "card_id", "amount")


def period_reports(
    ledger: DataFrame,
    as_of: datetime,
    report_types: Sequence[str] = tuple(REPORT_PERIODS),
) -> DataFrame:
    """Return one row per supported report type, using a single scan of the longest period.

    Each period starts one lookback interval before ``as_of`` and has no upper bound. The flagged
    count is null for an empty period.
    """
    as_of_sql = timestamp_literal(as_of)
    period_filters = {
        name: f"created_at >= {as_of_sql} - INTERVAL {REPORT_PERIODS[name]}"
        for name in report_types
        if name in REPORT_PERIODS
    }
    if not period_filters:
        return conform_to_schema(ledger.filter("false"), SCHEMAS["reports"])
    report_structs = ", ".join(f"""struct(
            '{name}' AS report_type,
            {total("amount", in_period)} AS total_amount,
            count_if({in_period}) AS total_transactions,
            sum(IF({in_period}, IF(is_flagged, 1, 0), NULL)) AS flagged_transactions,
            {as_of_sql} AS created_at)""" for name, in_period in period_filters.items())
    recent_transactions = ledger.filter(" OR ".join(period_filters.values()))
    return recent_transactions.selectExpr(
        f"array({report_structs}) AS reports"
    ).selectExpr("inline(reports)")


def file_reports(bank: Bank, as_of: datetime, report_types: Sequence[str]) -> Changes:
    """Append the period reports that do not already exist for ``as_of``."""
    lookback_days = max(
        (_MAX_PERIOD_DAYS.get(name, 0) for name in report_types), default=0
    )
    recent_transactions = bank.ledger_since(
        as_of.date() - timedelta(days=lookback_days)
    )
    reports = period_reports(recent_transactions, as_of, report_types)
    new_reports = reports.join(
        bank.or_empty("reports"), ["report_type", "created_at"], "left_anti"
    )
    return Changes(append={"reports": new_reports})
