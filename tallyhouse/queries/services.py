"""Back-office requests: blocks, loans, cashback, estates and status changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import services
from tallyhouse.operators.reports import count_blocks_per_user
from tallyhouse.operators.services.statuses import AUDIT_MESSAGE
from tallyhouse.plans.relations import skew_join, union_by_name
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.sources.bank import Bank


def _get_service_outcomes(bank: Bank, action: str) -> DataFrame:
    return bank.added("service_outcomes").filter(f"action = '{action}'")


def emergency_block(spark: SparkSession, folder: str) -> DataFrame:
    """Block reported cards and return each request's outcome with its user's block count."""
    bank = services.emergency_block(spark, folder, new_scratch_path(spark, "blocks"))
    outcomes = skew_join(
        _get_service_outcomes(bank, "block"),
        count_blocks_per_user(bank["blocked_users"]),
        "user_id",
    )
    return outcomes.selectExpr(
        "seq", "accepted", "reason AS refusal", "card_blocked", "block_count"
    )


EMERGENCY_BLOCK_SQL = """
WITH reports AS (
    SELECT DISTINCT seq, card_id, request.user_id, is_blocked,
           coalesce(cards.user_id = request.user_id, false) AS accepted
    FROM service_requests AS request LEFT JOIN cards ON id = card_id WHERE request_type = 'block'
), events AS (
    SELECT user_id, count(*) AS block_count
    FROM (SELECT user_id FROM reports UNION ALL SELECT user_id FROM blocked_users) GROUP BY ALL
)
SELECT seq, accepted, if(accepted, NULL, 'not_owner') AS refusal,
       is_blocked OR bool_or(accepted) OVER (PARTITION BY card_id) AS card_blocked, block_count
FROM reports LEFT JOIN events USING (user_id)
"""


def issue_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Disburse loans and return each request's outcome and terms."""
    bank = services.issue_loans(spark, folder, new_scratch_path(spark, "loans"))
    return _get_service_outcomes(bank, "loan").selectExpr(
        "seq",
        "accepted",
        "reason",
        "repayment",
        "due_at",
        "card_balance",
        "card_blocked",
    )


ISSUE_LOANS_SQL = """
WITH judged AS (
    SELECT DISTINCT seq, requested_at, card_id, amount, is_blocked, limit_amount,
           if(id IS NULL, NULL, coalesce(balance, 0)) AS opening,
           CASE WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amount'
                WHEN NOT coalesce(cards.user_id = request.user_id, false) THEN 'not_owner'
           END AS refusal
    FROM service_requests AS request LEFT JOIN cards ON id = card_id WHERE request_type = 'loan'
), running AS (
    SELECT *, sum(amount) FILTER (refusal IS NULL)
                  OVER (PARTITION BY card_id ORDER BY requested_at, seq) AS lent
    FROM judged
)
SELECT seq, refusal IS NULL AS accepted, refusal AS reason,
       if(accepted, amount::HUGEINT * 11 // 10, NULL)::BIGINT AS repayment,
       if(accepted, requested_at + INTERVAL 1 MONTH, NULL) AS due_at,
       (opening + coalesce(lent, 0))::BIGINT AS card_balance,
       is_blocked OR coalesce(opening + lent > limit_amount, false) AS card_blocked
FROM running
"""


def apply_cashback(spark: SparkSession, folder: str) -> DataFrame:
    """Pay cashback claims and return each claim's outcome."""
    bank = services.apply_cashback(spark, folder, new_scratch_path(spark, "claims"))
    claims = _get_service_outcomes(bank, "cashback")
    return claims.selectExpr("seq", "accepted", "reason", "credit", "card_balance")


def cashback_run(spark: SparkSession, folder: str) -> DataFrame:
    """Pay standard cashback and return the outcome for each successful, unflagged transaction."""
    bank = services.cashback_run(spark, folder, new_scratch_path(spark, "cashback"))
    return bank["cashback_outcomes"].select(
        "transaction_id", "reason", "credit", "card_balance"
    )


def settle_estates(spark: SparkSession, folder: str) -> DataFrame:
    """Settle estates and return each request's outcome."""
    bank = services.settle_estates(spark, folder, new_scratch_path(spark, "estates"))
    return _get_service_outcomes(bank, "estate").selectExpr(
        "seq",
        "accepted",
        "reason",
        "credit AS transferred",
        "card_balance AS heir_balance",
    )


def apply_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply status updates to the ledger and return each applied update with its audit message."""
    bank = services.apply_status_updates(
        spark, folder, new_scratch_path(spark, "statuses")
    )
    applied_updates = _get_service_outcomes(bank, "status").filter("accepted")
    return applied_updates.selectExpr(
        "seq",
        "transaction_id",
        "old_status",
        "new_status",
        f"{AUDIT_MESSAGE} AS message",
        "is_final",
    )


APPLY_STATUS_UPDATES_SQL = """
WITH writes AS (
    SELECT seq, transaction_id, new_status,
           if(row_number() OVER in_order = 1, status, lag(new_status) OVER in_order) AS old_status,
           row_number() OVER in_order = count(*) OVER (PARTITION BY id) AS is_final
    FROM (SELECT DISTINCT * FROM service_requests WHERE request_type = 'status')
    JOIN card_transactions ON id = transaction_id
    WINDOW in_order AS (PARTITION BY id ORDER BY requested_at, seq)
)
SELECT seq, transaction_id, old_status, new_status,
       'Transaction status changed: ' || old_status || '->' || new_status AS message, is_final
FROM writes
"""


def replay_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay both request feeds merged in time order and return outcomes by feed and ``seq``."""
    bank = services.replay_all_requests(
        spark, folder, new_scratch_path(spark, "replay")
    )
    request_cols = ("seq", "requested_at", "action")
    outcome_cols = ("accepted", "reason", "card_id", "card_balance", "card_blocked")
    return union_by_name(
        bank.added("money_outcomes").selectExpr(
            "'money' AS feed", *request_cols, *outcome_cols
        ),
        bank.added("service_outcomes").selectExpr(
            "'service' AS feed", *request_cols, *outcome_cols
        ),
    )
