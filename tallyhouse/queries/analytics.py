"""Customer, debt and turnover analytics queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.analytics import (
    customers,
    debts,
    sketches,
    turnover,
    watchlists,
)
from tallyhouse.queries.defaults import DEFAULT_AS_OF, CLOCK_SQL, FLOWS_SQL
from tallyhouse.queries.loading import email_sql, phone_sql
from tallyhouse.queries.reports import USER_FINANCIAL_STATUS_SQL
from tallyhouse.sources.bank import Bank


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with balances, turnover, debt, fraud cases and blocks."""
    bank = Bank.open(spark, folder)
    fraud_cases_df = bank["fraud_cases"]
    blocked_users_df = bank["blocked_users"]
    return customers.customer_profile(
        bank.users,
        bank.cards,
        bank.ledger,
        bank.payments,
        fraud_cases_df,
        blocked_users_df,
    )


CUSTOMER_PROFILE_SQL = f"""
WITH ledger AS (
    SELECT sender.user_id AS sender_id, receiver.user_id AS receiver_id, entry.created_at,
           if(status = 'success' AND transaction_type = 'transfer', amount, 0) AS moved
    FROM card_transactions AS entry
    LEFT JOIN cards AS sender ON sender.id = from_card_id
    LEFT JOIN cards AS receiver ON receiver.id = to_card_id
)
SELECT user_id, total_cards, total_balance AS live_balance,
       (SELECT coalesce(sum(moved), 0)::BIGINT FROM ledger WHERE sender_id = user_id)
           AS sent_volume,
       (SELECT coalesce(sum(moved), 0)::BIGINT FROM ledger WHERE receiver_id = user_id)
           AS received_volume,
       (SELECT max(created_at) FROM ledger WHERE sender_id = user_id) AS last_transaction_at,
       (SELECT coalesce(sum(amount), 0)::BIGINT FROM scheduled_payments
        WHERE user_id = holder.user_id AND status IN ('pending', 'failed')) AS open_debt,
       (SELECT count(*) FROM fraud_cases WHERE user_id = holder.user_id) AS case_count,
       (SELECT count(*) FROM blocked_users WHERE user_id = holder.user_id) AS block_count
FROM ({USER_FINANCIAL_STATUS_SQL}) AS holder
"""


def balance_cache_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose cached balance or VIP flag conflicts with their cards or VIP records."""
    bank = Bank.open(spark, folder)
    return customers.balance_cache_drift(bank.users, bank.cards, bank["vip_users"])


BALANCE_CACHE_DRIFT_SQL = f"""
SELECT * FROM (
    SELECT id AS user_id, stored.total_balance AS cached_balance,
           live.total_balance AS live_balance, cached_balance - live_balance AS difference,
           (stored.is_vip IS TRUE) <> (vip_users.user_id IS NOT NULL)
               OR live_balance >= 900000000 AND stored.is_vip IS NOT TRUE AS vip_mismatch
    FROM bank_users AS stored
    JOIN ({USER_FINANCIAL_STATUS_SQL}) AS live ON live.user_id = id
    LEFT JOIN vip_users ON vip_users.user_id = id
) WHERE difference IS NULL OR difference <> 0 OR vip_mismatch
"""


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly share of active customers in each registration-month cohort."""
    bank = Bank.open(spark, folder)
    return customers.retention_cohorts(bank.users, bank.cards, bank.ledger)


RETENTION_COHORTS_SQL = """
WITH members AS (
    SELECT id AS user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM bank_users
)
SELECT cohort_month, date_trunc('month', ledger.created_at)::DATE AS activity_month,
       count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS active_share
FROM card_transactions AS ledger JOIN cards ON cards.id = from_card_id JOIN members USING (user_id)
WHERE status = 'success' GROUP BY cohort_month, activity_month, cohort_size
"""


def deposit_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deposits by customer balance percentile, highest balances first."""
    bank = Bank.open(spark, folder)
    return customers.deposit_concentration(bank.users, bank.cards)


DEPOSIT_CONCENTRATION_SQL = f"""
WITH banded AS (
    SELECT total_balance AS holding,
           1 + 100 * (row_number() OVER (ORDER BY total_balance DESC, user_id) - 1)
               // count(*) OVER () AS band
    FROM ({USER_FINANCIAL_STATUS_SQL})
)
SELECT band::INTEGER AS band, count(*) AS user_count, min(holding) AS lowest_holding,
       max(holding) AS highest_holding, sum(holding)::BIGINT AS band_total,
       (sum(sum(holding)) OVER (ORDER BY band))::BIGINT AS cumulative_total
FROM banded GROUP BY band
"""


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top three counterparties by total amount sent."""
    bank = Bank.open(spark, folder)
    return customers.top_counterparties(bank.ledger, bank.cards)


TOP_COUNTERPARTIES_SQL = f"""
WITH pairs AS (
    SELECT sender.user_id, receiver.user_id AS counterparty_id, count(*) AS transfer_count,
           sum(amount)::BIGINT AS total_amount
    FROM ({FLOWS_SQL})
    JOIN cards AS sender ON sender.id = from_card_id
    JOIN cards AS receiver ON receiver.id = to_card_id
    GROUP BY ALL HAVING sender.user_id <> receiver.user_id
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY total_amount DESC, counterparty_id))::INT
           AS rank_no,
       counterparty_id, transfer_count, total_amount
FROM pairs QUALIFY rank_no <= 3
"""


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve customer records to a person ID by matching phone numbers or email addresses."""
    return customers.duplicate_customers(Bank.open(spark, folder).users)


DUPLICATE_CUSTOMERS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT id, {phone_sql("phone_number")} AS phone, {email_sql("email")} AS address FROM bank_users
), links AS (
    SELECT one.id AS a, two.id AS b FROM contacts AS one JOIN contacts AS two USING (phone)
    WHERE length(phone) = 12
    UNION
    SELECT one.id, two.id FROM contacts AS one JOIN contacts AS two USING (address)
    WHERE address <> ''
), reach(user_id, other) AS (
    SELECT id, id FROM bank_users UNION SELECT user_id, b FROM reach JOIN links ON a = other
)
SELECT user_id, min(other) AS person_id, count(*) AS record_count FROM reach GROUP BY ALL
"""


def debt_aging(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each debtor's outstanding amounts, bucketed by days past due."""
    bank = Bank.open(spark, folder)
    return debts.debt_aging(bank.payments, bank.users, as_of)


DEBT_AGING_SQL = f"""
SELECT user_id,
       sum(if(age <= 0, amount, 0))::BIGINT AS not_overdue,
       sum(if(age > 0 AND age <= 30, amount, 0))::BIGINT AS days_1_30,
       sum(if(age > 30 AND age <= 60, amount, 0))::BIGINT AS days_31_60,
       sum(if(age > 60 AND age <= 90, amount, 0))::BIGINT AS days_61_90,
       sum(if(age > 90, amount, 0))::BIGINT AS days_over_90,
       sum(amount)::BIGINT AS total_due, min(payment_date) AS oldest_due_at
FROM (SELECT *, {CLOCK_SQL}::DATE - payment_date::DATE AS age FROM scheduled_payments)
WHERE status IN ('pending', 'failed') AND amount > 0 AND user_id IN (SELECT id FROM bank_users)
GROUP BY ALL
"""


def payment_shortfall(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each card's cumulative shortfall at each of its upcoming payments."""
    bank = Bank.open(spark, folder)
    return debts.payment_shortfall(bank.payments, bank.cards, as_of)


PAYMENT_SHORTFALL_SQL = f"""
SELECT *, greatest(cumulative_due - available, 0) AS shortfall FROM (
    SELECT bill.id AS payment_id, card_id,
           (sum(amount) OVER (PARTITION BY card_id ORDER BY payment_date, bill.id))::BIGINT
               AS cumulative_due,
           if(NOT is_blocked AND balance > 0, balance, 0) AS available
    FROM scheduled_payments AS bill JOIN cards ON cards.id = card_id
    WHERE status = 'pending' AND amount > 0 AND payment_date <= {CLOCK_SQL} + INTERVAL 7 DAYS
)
"""


def payment_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile completed payments one-to-one with transfers to the collection card."""
    bank = Bank.open(spark, folder)
    return debts.payment_ledger_reconciliation(bank.payments, bank.ledger)


PAYMENT_LEDGER_RECONCILIATION_SQL = """
WITH paid AS (
    SELECT card_id, amount, id AS payment_id,
           row_number() OVER (PARTITION BY card_id, amount ORDER BY payment_date, id) AS pair_no
    FROM scheduled_payments WHERE status = 'completed'
), collected AS (
    SELECT from_card_id AS card_id, amount, id AS transaction_id,
           row_number() OVER (PARTITION BY from_card_id, amount ORDER BY created_at, id) AS pair_no
    FROM card_transactions
    WHERE status = 'success' AND transaction_type = 'transfer' AND to_card_id = 1
)
SELECT card_id, amount, pair_no, payment_id, transaction_id,
       if(payment_id IS NULL, 'ledger_only', if(transaction_id IS NULL, 'payment_only', 'matched'))
           AS outcome
FROM paid FULL JOIN collected USING (card_id, amount, pair_no)
WHERE card_id IS NOT NULL AND amount IS NOT NULL
"""


def card_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's statement lines with a running net total of successful transactions."""
    bank = Bank.open(spark, folder)
    return turnover.card_statements(bank.ledger, bank.cards)


CARD_STATEMENTS_SQL = """
WITH moved AS (
    SELECT * FROM card_transactions WHERE status = 'success' AND amount IS NOT NULL
), lines AS (
    SELECT from_card_id AS card_id, id AS transaction_id, 'debit' AS side, created_at,
           -amount AS signed_amount
    FROM moved WHERE transaction_type IN ('transfer', 'withdrawal')
    UNION ALL
    SELECT if(transaction_type = 'deposit', from_card_id, to_card_id), id, 'credit', created_at,
           amount
    FROM moved WHERE transaction_type IN ('transfer', 'deposit')
)
SELECT *, (sum(signed_amount) OVER (
           PARTITION BY card_id ORDER BY created_at, transaction_id, side DESC
       ))::BIGINT AS running_net
FROM lines WHERE card_id IN (SELECT id FROM cards)
"""


def turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up turnover by month, card type and transaction type, with subtotals and grand total."""
    bank = Bank.open(spark, folder)
    return turnover.turnover_rollup(bank.ledger, bank.cards)


TURNOVER_ROLLUP_SQL = """
SELECT (3 - grouping(month_start) - grouping(card_type) - grouping(transaction_type))::INTEGER
           AS depth,
       month_start, card_type, transaction_type, count(*) AS transaction_count,
       coalesce(sum(amount) FILTER (status = 'success'), 0)::BIGINT AS successful_volume,
       count(*) FILTER (is_flagged) AS flagged_count, count(DISTINCT from_card_id) AS sending_cards
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month_start FROM card_transactions)
LEFT JOIN cards ON cards.id = from_card_id
GROUP BY ROLLUP (month_start, card_type, transaction_type)
"""


def limit_warnings(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find unblocked cards that would exceed their limit once pending credits are posted."""
    bank = Bank.open(spark, folder)
    requests_df = bank.pending("money_requests")
    return watchlists.limit_warnings(bank.cards, requests_df, bank.payments, as_of)


LIMIT_WARNINGS_SQL = f"""
WITH calls AS (
    SELECT DISTINCT * FROM money_requests
), senders AS (
    SELECT id FROM cards WHERE NOT is_blocked
), credits AS (
    SELECT to_card_id AS id, amount FROM calls
    WHERE op_type = 'transfer' AND from_card_id <> to_card_id AND from_card_id IN (FROM senders)
    UNION ALL SELECT from_card_id, amount FROM calls WHERE op_type = 'deposit'
    UNION ALL SELECT 1, amount FROM scheduled_payments
    WHERE status = 'pending' AND payment_date <= {CLOCK_SQL}
      AND card_id <> 1 AND card_id IN (FROM senders)
)
SELECT id AS card_id, user_id, limit_amount - coalesce(balance, 0) AS headroom,
       sum(amount)::BIGINT AS incoming, headroom < 0 AS already_over
FROM cards JOIN credits USING (id) WHERE NOT is_blocked AND amount > 0
GROUP BY ALL HAVING incoming > headroom
"""


def dormant_cards(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find unblocked cards with a positive balance that have been unused for at least 90 days."""
    bank = Bank.open(spark, folder)
    return watchlists.dormant_cards(bank.cards, bank.ledger, as_of)


DORMANT_CARDS_SQL = f"""
SELECT cards.id AS card_id, user_id, balance, max(ledger.created_at) AS last_used_at,
       ({CLOCK_SQL}::DATE - coalesce(last_used_at, cards.created_at)::DATE)::INTEGER AS idle_days
FROM cards LEFT JOIN card_transactions AS ledger
    ON from_card_id = cards.id AND status = 'success' AND ledger.created_at <= {CLOCK_SQL}
WHERE NOT is_blocked AND balance > 0
GROUP BY cards.id, user_id, balance, cards.created_at HAVING idle_days >= 90
"""


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active card counts for each day."""
    return sketches.approx_active_cards(Bank.open(spark, folder).ledger)


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate amount percentiles by month and transaction type."""
    return sketches.approx_amount_percentiles(Bank.open(spark, folder).ledger)


def approx_busiest_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate heavy hitters: cards that send or receive a large share of transactions."""
    return sketches.approx_busiest_cards(Bank.open(spark, folder).ledger)
