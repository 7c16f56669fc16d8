"""Audit, anti-money laundering and transfer network queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.analytics import audit, laundering
from tallyhouse.operators.network import groups, rank, tracing
from tallyhouse.queries.defaults import FLOWS_SQL, DEFAULT_SEED
from tallyhouse.sources.bank import Bank


def audit_sample(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all large or flagged transactions and a deterministic 1% sample of the rest."""
    return audit.audit_sample(Bank.open(spark, folder).ledger, seed)


def fraud_case_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find flagged transactions and cases missing from the investigation report, with reasons."""
    bank = Bank.open(spark, folder)
    return audit.fraud_case_gaps(
        bank.ledger, bank["fraud_cases"], bank.cards, bank.users
    )


FRAUD_CASE_GAPS_SQL = """
WITH suspects AS (
    SELECT transaction_id FROM fraud_cases UNION SELECT id FROM card_transactions WHERE is_flagged
)
SELECT transaction_id, CASE
           WHEN ledger.id IS NULL THEN 'unknown_transaction'
           WHEN is_flagged IS NOT TRUE THEN 'case_without_flag'
           WHEN cases IS NULL THEN 'flag_without_case'
           WHEN bank_users.id IS NULL THEN 'unknown_sender'
       END AS gap, coalesce(cases, 0) AS case_count, amount
FROM suspects
LEFT JOIN (SELECT transaction_id, count(*) AS cases FROM fraud_cases GROUP BY ALL)
    USING (transaction_id)
LEFT JOIN card_transactions AS ledger ON ledger.id = transaction_id
LEFT JOIN cards ON cards.id = from_card_id
LEFT JOIN bank_users ON bank_users.id = cards.user_id
WHERE gap IS NOT NULL
"""


def transaction_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per suspicious transaction with its case reasons and audit log messages."""
    bank = Bank.open(spark, folder)
    return audit.transaction_audit_trail(
        bank.ledger, bank["fraud_cases"], bank["audit_logs"]
    )


TRANSACTION_AUDIT_TRAIL_SQL = """
SELECT id AS transaction_id, amount,
       coalesce((SELECT list(DISTINCT reason ORDER BY reason) FROM fraud_cases
                 WHERE transaction_id = id), []) AS case_reasons,
       coalesce((SELECT list(message ORDER BY log.created_at NULLS LAST, message)
                 FROM audit_logs AS log WHERE transaction_id = id AND message IS NOT NULL), [])
           AS log_messages
FROM card_transactions WHERE is_flagged OR id IN (SELECT transaction_id FROM fraud_cases)
"""


def double_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that are likely duplicate postings."""
    return audit.find_duplicate_postings(Bank.open(spark, folder).ledger)


DOUBLE_POSTINGS_SQL = """
WITH RECURSIVE steps AS (
    SELECT id AS transaction_id, lag(id) OVER alike AS previous_id, from_card_id AS card_id, amount
    FROM card_transactions
    WHERE status = 'success' AND from_card_id IS NOT NULL AND amount IS NOT NULL
    WINDOW alike AS (
        PARTITION BY from_card_id, to_card_id, transaction_type, amount ORDER BY created_at, id
    )
    QUALIFY created_at - lag(created_at) OVER alike <= INTERVAL 300 SECONDS
), runs(transaction_id, original_id) AS (
    SELECT transaction_id, previous_id FROM steps
    WHERE previous_id NOT IN (SELECT transaction_id FROM steps)
    UNION ALL
    SELECT steps.transaction_id, original_id
    FROM runs JOIN steps ON previous_id = runs.transaction_id
)
SELECT transaction_id, previous_id, original_id, card_id, amount
FROM steps JOIN runs USING (transaction_id)
"""


def activity_after_block(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful debits from a customer's cards after that customer was blocked."""
    bank = Bank.open(spark, folder)
    return audit.activity_after_block(bank.ledger, bank.cards, bank["blocked_users"])


ACTIVITY_AFTER_BLOCK_SQL = """
SELECT ledger.id AS transaction_id, user_id, amount, ledger.created_at,
       max(block.blocked_at) AS blocked_at, count(DISTINCT block.blocked_at) AS earlier_blocks
FROM card_transactions AS ledger
JOIN cards ON cards.id = from_card_id JOIN blocked_users AS block USING (user_id)
WHERE status = 'success' AND transaction_type IN ('transfer', 'withdrawal')
  AND block.blocked_at <= ledger.created_at
GROUP BY ALL
"""


def split_large_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect structuring: large sums split into transfers below the large-amount threshold."""
    bank = Bank.open(spark, folder)
    return laundering.detect_structuring(bank.ledger, bank.cards)


SPLIT_LARGE_TRANSFERS_SQL = """
WITH pieces AS (
    SELECT ledger.id, user_id, ledger.created_at, amount
    FROM card_transactions AS ledger JOIN cards ON cards.id = from_card_id
    WHERE status = 'success' AND transaction_type = 'transfer'
      AND amount BETWEEN 15000000 AND 149999999
)
SELECT piece.id AS transaction_id, user_id, piece.created_at, count(*) AS piece_count,
       sum(earlier.amount)::BIGINT AS window_amount
FROM pieces AS piece JOIN pieces AS earlier USING (user_id)
WHERE (earlier.created_at, earlier.id) <= (piece.created_at, piece.id)
  AND earlier.created_at >= piece.created_at - INTERVAL 24 HOURS
GROUP BY ALL HAVING window_amount >= 150000000
"""


def pass_through_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming transfers that a card forwards almost in full within an hour."""
    return laundering.pass_through_transfers(Bank.open(spark, folder).ledger)


PASS_THROUGH_TRANSFERS_SQL = f"""
WITH flows AS ({FLOWS_SQL})
SELECT incoming.id AS in_transaction_id, incoming.to_card_id AS card_id,
       incoming.amount AS in_amount, onward.id AS out_transaction_id, onward.amount AS out_amount
FROM flows AS incoming JOIN flows AS onward ON onward.from_card_id = incoming.to_card_id
WHERE onward.created_at > incoming.created_at
  AND onward.created_at <= incoming.created_at + INTERVAL 1 HOUR
  AND onward.amount <= incoming.amount
  AND onward.amount::HUGEINT * 10 >= incoming.amount::HUGEINT * 9
QUALIFY row_number() OVER (PARTITION BY incoming.id ORDER BY onward.created_at, onward.id) = 1
"""


def round_trip_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfer cycles that return to the source card via two other cards within 24 hours."""
    return laundering.round_trip_transfers(Bank.open(spark, folder).ledger)


ROUND_TRIP_TRANSFERS_SQL = f"""
WITH flows AS ({FLOWS_SQL})
SELECT one.id AS first_id, two.id AS second_id, three.id AS third_id, one.from_card_id AS card_id,
       least(one.amount, two.amount, three.amount) AS smallest_amount
FROM flows AS one
JOIN flows AS two ON two.from_card_id = one.to_card_id AND two.created_at > one.created_at
JOIN flows AS three ON three.from_card_id = two.to_card_id AND three.created_at > two.created_at
WHERE three.to_card_id = one.from_card_id AND three.created_at <= one.created_at + INTERVAL 24 HOURS
"""


def mutual_transfer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of cards connected by bidirectional transfers, with their fraud cases."""
    bank = Bank.open(spark, folder)
    return groups.mutual_transfer_groups(bank.ledger, bank["fraud_cases"])


def transfer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's community in the transfer graph, ranked by its share of fraud cases."""
    bank = Bank.open(spark, folder)
    return groups.transfer_communities(bank.ledger, bank["fraud_cases"])


def trace_suspect_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find all cards reachable by funds from a transfer with a blocking fraud case."""
    bank = Bank.open(spark, folder)
    return tracing.trace_suspect_funds(bank.ledger, bank["fraud_cases"])


def card_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score cards by their centrality in the money flow graph."""
    return rank.card_flow_rank(Bank.open(spark, folder).ledger)
