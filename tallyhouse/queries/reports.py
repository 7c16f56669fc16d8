"""Queries for standard reports, periodic reports and simple listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.jobs import reporting
from tallyhouse.operators import reports
from tallyhouse.plans.relations import union_by_name
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.queries.defaults import DEFAULT_AS_OF, CLOCK_SQL
from tallyhouse.sources.bank import Bank


def user_financial_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's card count and current balance."""
    bank = Bank.open(spark, folder)
    return reports.user_financial_status(bank.users, bank.cards)


USER_FINANCIAL_STATUS_SQL = """
SELECT id AS user_id, name, status AS user_status, is_vip,
       (SELECT count(*) FROM cards WHERE user_id = bank_users.id) AS total_cards,
       (SELECT coalesce(sum(balance), 0)::BIGINT FROM cards WHERE user_id = bank_users.id)
           AS total_balance,
       created_at AS registration_date
FROM bank_users
"""


def fraudulent_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return flagged transactions with their sender and fraud case, for investigators."""
    bank = Bank.open(spark, folder)
    return reports.fraudulent_activities(
        bank.ledger, bank.cards, bank.users, bank["fraud_cases"]
    )


FRAUDULENT_ACTIVITIES_SQL = """
WITH senders AS (
    SELECT cards.id AS from_card_id, bank_users.id AS sender_id, name AS sender_name
    FROM bank_users JOIN cards ON cards.user_id = bank_users.id
), flagged AS (
    SELECT id AS transaction_id, from_card_id, sender_id, sender_name, amount, created_at
    FROM card_transactions JOIN senders USING (from_card_id) WHERE is_flagged
)
SELECT flagged.*, reason AS fraud_reason, status AS investigation_status
FROM fraud_cases JOIN flagged USING (transaction_id)
"""


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return turnover, flagged transaction counts and counts by type per calendar day."""
    return reports.daily_summary(Bank.open(spark, folder).ledger)


DAILY_SUMMARY_SQL = """
SELECT created_at::DATE AS operation_date,
       count(*) AS total_transactions_count,
       coalesce(sum(amount) FILTER (status = 'success'), 0)::BIGINT AS successful_volume,
       count(*) FILTER (is_flagged) AS flagged_count,
       count(*) FILTER (transaction_type = 'transfer') AS transfer_count,
       count(*) FILTER (transaction_type = 'withdrawal') AS withdrawal_count,
       count(*) FILTER (transaction_type = 'deposit') AS deposit_count
FROM card_transactions GROUP BY ALL
"""


def blocked_user_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block history and frozen funds of currently blocked customers."""
    bank = Bank.open(spark, folder)
    return reports.blocked_user_details(bank.users, bank["blocked_users"])


BLOCKED_USER_DETAILS_SQL = """
SELECT id, name, reason AS block_reason, blocked_at, total_balance AS frozen_funds
FROM blocked_users JOIN bank_users ON id = user_id AND status = 'blocked'
"""


def active_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return every unpaid scheduled payment with its debtor."""
    bank = Bank.open(spark, folder)
    return reports.active_loans(bank.payments, bank.users)


ACTIVE_LOANS_SQL = """
WITH debtors AS (SELECT id AS user_id, name AS debtor_name FROM bank_users)
SELECT id AS payment_id, debtor_name, amount AS due_amount, payment_date, status AS payment_status
FROM scheduled_payments JOIN debtors USING (user_id)
WHERE status IN ('pending', 'failed')
"""


def card_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the card count, balances and block rate per card type."""
    return reports.card_usage(Bank.open(spark, folder).cards)


CARD_USAGE_SQL = """
SELECT card_type, count(*) AS total_cards,
       coalesce(sum(balance), 0)::BIGINT AS total_balance_on_cards,
       total_balance_on_cards // greatest(count(balance), 1) AS average_balance,
       count(*) FILTER (is_blocked) AS blocked_cards_count,
       ((blocked_cards_count * 100000 // total_cards + 5) // 10 * 0.01)::DECIMAL(5, 2)
           AS block_rate_percentage
FROM cards GROUP BY card_type
"""


def vip_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return active VIP customers with contact details and transaction counts."""
    bank = Bank.open(spark, folder)
    return reports.vip_customers(bank.users, bank.cards, bank.ledger)


VIP_CUSTOMERS_SQL = """
WITH uses AS (
    SELECT user_id AS id, count(*) AS n
    FROM cards JOIN card_transactions ON from_card_id = cards.id GROUP BY user_id
)
SELECT id, name, phone_number, total_balance, last_active_at, coalesce(n, 0) AS total_tx_count
FROM bank_users LEFT JOIN uses USING (id) WHERE is_vip AND status = 'active'
"""


def upcoming_payments(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return pending payments due within a week and whether the card balance covers each."""
    bank = Bank.open(spark, folder)
    return reports.upcoming_payments(bank.payments, bank.users, bank.cards, as_of)


UPCOMING_PAYMENTS_SQL = f"""
SELECT id, name, amount, payment_date,
       (payment_date::DATE - {CLOCK_SQL}::DATE)::INTEGER AS days_left,
       if(balance >= amount, 'Ready', 'Low Balance') AS fund_status
FROM scheduled_payments
JOIN (SELECT id AS user_id, name FROM bank_users) USING (user_id)
JOIN (SELECT id AS card_id, balance FROM cards) USING (card_id)
WHERE status = 'pending' AND payment_date BETWEEN {CLOCK_SQL} AND {CLOCK_SQL} + INTERVAL 7 DAYS
"""


def user_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's membership level and number of past blocks."""
    bank = Bank.open(spark, folder)
    return reports.user_monitoring(bank.users, bank["blocked_users"])


USER_MONITORING_SQL = """
SELECT id, name, status, if(is_vip, 'VIP', 'Standard') AS membership,
       count(blocked_at) AS block_count, total_balance, last_active_at
FROM bank_users LEFT JOIN blocked_users ON user_id = id GROUP BY ALL
"""


def retention_risk(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return active customers with a risk level based on days of inactivity."""
    return reports.retention_risk(Bank.open(spark, folder).users, as_of)


RETENTION_RISK_SQL = f"""
SELECT id, name, total_balance, last_active_at,
       ({CLOCK_SQL}::DATE - last_active_at::DATE)::INTEGER AS inactive_days,
       if(inactive_days >= 20, if(inactive_days > 60, 'High Risk', 'Medium Risk'), 'Active')
           AS risk_level
FROM bank_users WHERE status = 'active'
"""


def active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return unblocked cards with their owners."""
    return reports.active_cards(Bank.open(spark, folder).cards)


ACTIVE_CARDS_SQL = "SELECT id, user_id FROM cards WHERE NOT is_blocked"


def due_payments(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the scheduled payments that the next collection run will attempt."""
    return reports.due_payments(Bank.open(spark, folder).payments, as_of)


DUE_PAYMENTS_SQL = f"""
SELECT id, card_id, amount FROM scheduled_payments
WHERE status = 'pending' AND payment_date <= {CLOCK_SQL}
"""


def period_reports(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return the daily, weekly and monthly turnover reports."""
    snapshot = reporting.period_reports(
        spark, folder, new_scratch_path(spark, "reports"), as_of
    )
    return snapshot["reports"].filter(f"created_at = {timestamp_literal(as_of)}")


PERIOD_REPORTS_SQL = f"""
SELECT report_type, coalesce(sum(amount), 0)::BIGINT AS total_amount,
       count(id) AS total_transactions,
       if(count(id) > 0, count(id) FILTER (is_flagged), NULL) AS flagged_transactions,
       {CLOCK_SQL} AS created_at
FROM (VALUES ('daily', INTERVAL 1 DAY), ('weekly', INTERVAL 7 DAYS), ('monthly', INTERVAL 1 MONTH))
    AS periods(report_type, length)
LEFT JOIN card_transactions AS ledger ON ledger.created_at >= {CLOCK_SQL} - length
GROUP BY report_type
"""


def publish_reports(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the ten standard reports as named, queryable tables and return their row counts."""
    snapshot = reporting.publish_reports(
        spark, folder, new_scratch_path(spark, "reports"), as_of
    )
    return union_by_name(
        *(
            snapshot[name].selectExpr(
                f"'{name}' AS report_name", "count(*) AS row_count"
            )
            for name in snapshot.manifest.tables
        )
    )


PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({report_sql})"
    for name, report_sql in {
        "user_financial_status": USER_FINANCIAL_STATUS_SQL,
        "fraudulent_activities": FRAUDULENT_ACTIVITIES_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "blocked_user_details": BLOCKED_USER_DETAILS_SQL,
        "active_loans": ACTIVE_LOANS_SQL,
        "card_usage": CARD_USAGE_SQL,
        "vip_customers": VIP_CUSTOMERS_SQL,
        "upcoming_payments": UPCOMING_PAYMENTS_SQL,
        "user_monitoring": USER_MONITORING_SQL,
        "retention_risk": RETENTION_RISK_SQL,
    }.items()
)


def restate_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the daily summary after late status changes and return the affected days."""
    snapshot = reporting.restate_daily_summary(
        spark, folder, new_scratch_path(spark, "summary")
    )
    return snapshot["restated_days"]


RESTATE_DAILY_SUMMARY_SQL = """
WITH last_writes AS (
    SELECT transaction_id, new_status FROM service_requests WHERE request_type = 'status'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY requested_at DESC, seq DESC) = 1
)
SELECT created_at::DATE AS operation_date, count(transaction_id) AS updated_transactions,
       coalesce(sum(amount) FILTER (status = 'success'), 0)::BIGINT AS old_volume,
       coalesce(sum(amount) FILTER (if(transaction_id IS NULL, status, new_status) = 'success'),
                0)::BIGINT AS new_volume
FROM card_transactions LEFT JOIN last_writes ON transaction_id = id
GROUP BY operation_date HAVING updated_transactions > 0
"""
