"""Queries for data loading, customer onboarding and synthetic data generation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import archiving, loading, upkeep
from tallyhouse.operators import onboarding
from tallyhouse.plans.relations import aggregate
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.queries.defaults import DEFAULT_AS_OF, CLOCK_SQL, DEFAULT_SEED
from tallyhouse.sources.bank import Bank


def phone_sql(column: str) -> str:
    """Return a DuckDB SQL expression that normalizes a phone number."""
    digits = f"regexp_replace({column}, '[^0-9]', '', 'g')"
    return f"if({digits} LIKE '998%', {digits}[:12], '998' || right({digits}, 9))"


def email_sql(column: str) -> str:
    """Return a DuckDB SQL expression that normalizes an email address."""
    letters = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
    return f"translate(trim({column}, ' '), {letters}, lower({letters}))"


def load_bank_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported tables, quarantine invalid rows and count rows by table and verdict."""
    snapshot = loading.load_bank_snapshot(
        spark, folder, new_scratch_path(spark, "load")
    )
    return loading.load_counts(snapshot)


LOAD_BANK_SNAPSHOT_SQL = """
WITH everything AS (
    SELECT 'bank_users' AS table_name FROM bank_users
    UNION ALL BY NAME SELECT 'cards' AS table_name, user_id FROM cards
    UNION ALL BY NAME SELECT 'card_transactions' AS table_name, from_card_id AS card_id,
                             to_card_id, coalesce(amount, 0) AS amount FROM card_transactions
    UNION ALL BY NAME SELECT 'scheduled_payments' AS table_name, user_id, card_id,
                             coalesce(amount, 0) AS amount FROM scheduled_payments
    UNION ALL BY NAME SELECT 'fraud_cases' AS table_name, user_id, transaction_id FROM fraud_cases
    UNION ALL BY NAME SELECT 'blocked_users' AS table_name, user_id FROM blocked_users
    UNION ALL BY NAME SELECT 'vip_users' AS table_name, user_id FROM vip_users
    UNION ALL BY NAME SELECT 'audit_logs' AS table_name, transaction_id FROM audit_logs
)
SELECT table_name, CASE
           WHEN everything.user_id IS NOT NULL AND bank_users.id IS NULL THEN 'unknown_user'
           WHEN card_id IS NOT NULL AND first_card.id IS NULL THEN 'unknown_card'
           WHEN everything.to_card_id IS NOT NULL AND second_card.id IS NULL THEN 'unknown_card'
           WHEN transaction_id IS NOT NULL AND ledger.id IS NULL THEN 'unknown_transaction'
           WHEN everything.amount <= 0 THEN 'invalid_amount'
           ELSE 'loaded'
       END AS verdict, count(*) AS row_count
FROM everything
LEFT JOIN bank_users ON bank_users.id = everything.user_id
LEFT JOIN cards AS first_card ON first_card.id = card_id
LEFT JOIN cards AS second_card ON second_card.id = everything.to_card_id
LEFT JOIN card_transactions AS ledger ON ledger.id = transaction_id
GROUP BY ALL
"""


def archive_ledger(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive old, finalized transactions and report daily totals, with retention reasons."""
    bank = archiving.archive_ledger(
        spark, folder, new_scratch_path(spark, "archive"), as_of
    )
    return bank["archive_report"]


ARCHIVE_LEDGER_SQL = f"""
WITH judged AS (
    SELECT created_at::DATE AS operation_date, amount,
           created_at >= {CLOCK_SQL} - INTERVAL 1 MONTH AS is_recent,
           row_number() OVER (
               PARTITION BY from_card_id, is_recent ORDER BY created_at DESC, id DESC) AS from_last,
           (SELECT count(*) FROM fraud_cases WHERE transaction_id = id) AS cases,
           (SELECT count(*) FROM audit_logs WHERE transaction_id = id) AS logs,
           CASE WHEN is_recent THEN 'recent'
                WHEN status = 'pending' THEN 'unsettled'
                WHEN id IN (SELECT transaction_id FROM fraud_cases WHERE status = 'pending')
                    THEN 'open_case'
                WHEN from_card_id IS NOT NULL AND from_last <= 10 THEN 'card_history'
                ELSE 'archived' END AS verdict
    FROM card_transactions
)
SELECT operation_date, verdict, count(*) AS transaction_count,
       coalesce(sum(amount), 0)::BIGINT AS total_amount,
       sum(cases)::BIGINT AS case_count, sum(logs)::BIGINT AS log_count
FROM judged GROUP BY ALL
"""


def normalize_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each signup's phone number to the bank's standard format."""
    raw_phones = (
        Bank.open(spark, folder)["signups"].select("signup_id", "raw_phone").distinct()
    )
    return onboarding.normalize_phones(raw_phones)


NORMALIZE_PHONES_SQL = f"""
SELECT DISTINCT signup_id, raw_phone, {phone_sql("raw_phone")} AS phone_number FROM signups
"""


def onboard_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Create customers and cards from signups and return each signup's outcome."""
    bank = upkeep.onboard_customers(
        spark, folder, new_scratch_path(spark, "onboarding")
    )
    return bank["signup_outcomes"].drop("user_id")


ONBOARD_CUSTOMERS_SQL = f"""
WITH cleaned AS (
    SELECT DISTINCT signup_id, submitted_at, new_cards, {email_sql("email")} AS address,
           {phone_sql("raw_phone")} AS phone_number
    FROM signups
), reviewed AS (
    SELECT *, CASE
        WHEN coalesce(address, '') = '' THEN 'missing_email'
        WHEN address IN (SELECT {email_sql("email")} FROM bank_users)
          OR row_number() OVER (PARTITION BY address ORDER BY submitted_at, signup_id) > 1
            THEN 'duplicate_email'
    END AS reason
    FROM cleaned
), opened AS (
    SELECT signup_id, count(card) AS total_cards,
           count(*) FILTER (card.balance > card.limit_amount) AS blocked_cards,
           coalesce(sum(card.balance), 0)::BIGINT AS total_balance
    FROM reviewed
    LEFT JOIN (SELECT signup_id, unnest(new_cards) AS card FROM cleaned) USING (signup_id)
    WHERE reason IS NULL GROUP BY ALL
)
SELECT signup_id, address AS email, phone_number, reason, total_cards, blocked_cards,
       total_balance, total_balance >= 900000000 AS is_vip
FROM reviewed LEFT JOIN opened USING (signup_id)
"""


def generate_bank(
    spark: SparkSession,
    folder: str,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate a bank with the input's user count and return users with card and payment counts."""
    user_count = Bank.open(spark, folder).users.count()
    bank = loading.generate_bank(
        spark, new_scratch_path(spark, "bank"), user_count, seed, as_of
    )
    card_counts = aggregate(bank.cards, ["user_id AS id"], "count(*) AS card_count")
    payment_counts = aggregate(
        bank.payments, ["user_id AS id"], "count(*) AS payment_count"
    )
    return bank.users.join(card_counts, "id").join(payment_counts, "id")


def generate_cards(
    spark: SparkSession,
    folder: str,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate one or two synthetic cards for each customer."""
    return loading.generate_cards(
        spark, folder, new_scratch_path(spark, "cards"), seed, as_of
    ).cards


def generate_payments(
    spark: SparkSession,
    folder: str,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
    per_card: int = 1,
) -> DataFrame:
    """Generate synthetic scheduled payments for each card."""
    output_path = new_scratch_path(spark, "payments")
    return loading.generate_payments(
        spark, folder, output_path, seed, as_of, per_card
    ).payments


def generate_requests(
    spark: SparkSession,
    folder: str,
    seed: int = DEFAULT_SEED,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate one day of synthetic transfer and ATM requests for unblocked cards."""
    output_path = new_scratch_path(spark, "requests")
    requests = loading.generate_requests(spark, folder, output_path, seed, as_of)[
        "money_requests"
    ]
    return requests.drop("otp_code", "expected_otp")
