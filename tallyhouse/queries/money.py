"""Transfer, ATM and scheduled payment queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.jobs import money
from tallyhouse.operators.settlement import screening
from tallyhouse.operators.settlement.requests import with_transfer_totals
from tallyhouse.plans.relations import aggregate
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.queries.defaults import DEFAULT_AS_OF
from tallyhouse.sources.bank import Bank

_TRANSFER_OUTCOME = ("seq", "accepted", "reason", "card_balance AS sender_balance")


def settle_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Settle transfers as if processed sequentially and return each transfer's outcome."""
    bank = money.settle_transfers(spark, folder, new_scratch_path(spark, "transfers"))
    return (
        bank.added("money_outcomes")
        .filter("action = 'transfer'")
        .selectExpr(*_TRANSFER_OUTCOME)
    )


def verified_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Settle transfers, rejecting large ones without a valid one-time password (OTP)."""
    output_path = new_scratch_path(spark, "transfers")
    bank = money.settle_transfers(spark, folder, output_path, verify_codes=True)
    return (
        bank.added("money_outcomes")
        .filter("action = 'transfer'")
        .selectExpr(*_TRANSFER_OUTCOME)
    )


def settle_atm(spark: SparkSession, folder: str) -> DataFrame:
    """Settle withdrawals and deposits in order and return each request's outcome."""
    bank = money.settle_atm(spark, folder, new_scratch_path(spark, "atm"))
    outcomes_df = bank.added("money_outcomes").filter(
        "action IS DISTINCT FROM 'transfer'"
    )
    return outcomes_df.selectExpr(
        "seq", "accepted", "reason", "card_balance", "card_blocked"
    )


def process_scheduled_payments(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Process scheduled payments that are due and return each payment's outcome."""
    bank = money.process_scheduled_payments(
        spark, folder, new_scratch_path(spark, "bills"), as_of
    )
    outcomes_df = bank.added("payment_outcomes")
    return outcomes_df.selectExpr(
        "payment_id", "status", "reason", "card_balance AS sender_balance"
    )


def daily_close(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Process due payments, write the daily report and return it with payment outcome counts."""
    bank = money.daily_close(spark, folder, new_scratch_path(spark, "close"), as_of)
    payment_counts_df = aggregate(
        bank.added("payment_outcomes"),
        ["requested_at AS created_at"],
        "count_if(status = 'completed') AS payments_completed",
        "count_if(status = 'failed') AS payments_failed",
    )
    report_df = bank["reports"].filter(
        f"report_type = 'daily' AND created_at = {timestamp_literal(as_of)}"
    )
    return report_df.join(payment_counts_df, "created_at", "left").selectExpr(
        *report_df.columns,
        "coalesce(payments_completed, 0) AS payments_completed",
        "coalesce(payments_failed, 0) AS payments_failed",
    )


def screen_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate pending transfers against the current card state without changing balances."""
    bank = Bank.open(spark, folder)
    transfers_df = bank.pending("money_requests", screening.IS_TRANSFER_REQUEST)
    return screening.screen_transfers(transfers_df, bank.cards)


SCREEN_TRANSFERS_SQL = """
WITH judged AS (
    SELECT DISTINCT seq, CASE
        WHEN from_card_id = to_card_id THEN 'same_card'
        WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amount'
        WHEN sender.id IS NULL THEN 'unknown_card'
        WHEN sender.is_blocked OR coalesce(sender.balance, 0) < amount
            THEN 'blocked_or_insufficient'
        WHEN receiver.id IS NULL OR receiver.is_blocked THEN 'receiver_unavailable'
    END AS reason
    FROM money_requests
    LEFT JOIN cards AS sender ON sender.id = from_card_id
    LEFT JOIN cards AS receiver ON receiver.id = to_card_id
    WHERE op_type = 'transfer'
)
SELECT seq, reason IS NULL AS accepted, reason FROM judged
"""


def post_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Post pre-approved transfers and return each card's debits, credits and balance."""
    bank = money.post_transfers(spark, folder, new_scratch_path(spark, "postings"))
    totals_df = with_transfer_totals(bank.cards, bank.added("money_outcomes"))
    return totals_df.selectExpr("id AS card_id", "debited", "credited", "balance")


POST_TRANSFERS_SQL = """
WITH approved AS (
    SELECT DISTINCT * FROM money_requests
    WHERE op_type = 'transfer' AND amount > 0 AND from_card_id <> to_card_id
      AND from_card_id IN (SELECT id FROM cards) AND to_card_id IN (SELECT id FROM cards)
), moved AS (
    SELECT id AS card_id, coalesce(balance, 0) AS opening,
           (SELECT coalesce(sum(amount), 0)::BIGINT FROM approved WHERE from_card_id = id)
               AS debited,
           (SELECT coalesce(sum(amount), 0)::BIGINT FROM approved WHERE to_card_id = id) AS credited
    FROM cards
)
SELECT card_id, debited, credited, opening + credited - debited AS balance FROM moved
"""
