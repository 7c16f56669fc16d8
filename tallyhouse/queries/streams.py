"""Queries that run the streaming jobs on replayed feeds until all stored input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import day_of
from tallyhouse.operators.reports import fraudulent_activities
from tallyhouse.operators.settlement.requests import with_transfer_totals
from tallyhouse.operators.settlement.screening import (
    IS_ATM_REQUEST,
    IS_TRANSFER_REQUEST,
)
from tallyhouse.operators.views import users_with_holdings, with_owner
from tallyhouse.plans.relations import aggregate, union_by_name
from tallyhouse.plans.workspace import new_scratch_path
from tallyhouse.queries.rules import MERGE_CARD_CHANGES_SQL, REFRESH_TOTALS_SQL
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.run import Run
from tallyhouse.streaming import alerts, reports, requests
from tallyhouse.streaming.feeds import process_available, replay_feed, replay_in_order


def _new_run(spark: SparkSession, folder: str | None) -> Run:
    return Run(spark, folder, new_scratch_path(spark, "stream"))


def stream_large_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraud case opened for each large transaction in the stream."""
    run = _new_run(spark, folder)
    process_available(
        alerts.large_alerts(replay_feed(run.bank, "card_transactions"), run)
    )
    return run.bank["large_alerts"]


LARGE_ALERTS_SQL = """
SELECT ledger.id AS transaction_id, from_card_id AS card_id, amount, ledger.created_at, user_id,
       'pending' AS case_status
FROM card_transactions AS ledger JOIN cards ON cards.id = from_card_id WHERE amount >= 150000000
"""


def stream_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraud cases opened for cards used three times within five minutes."""
    run = _new_run(spark, folder)
    process_available(
        alerts.velocity_alerts(replay_feed(run.bank, "card_transactions"), run)
    )
    return run.bank["velocity_alerts"].drop("amount")


def stream_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts logged for amounts over ten times the card's rolling mean."""
    run = _new_run(spark, folder)
    process_available(
        alerts.anomaly_alerts(replay_feed(run.bank, "card_transactions"), run)
    )
    return run.bank["anomaly_alerts"].drop("created_at", "message")


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily turnover report, updated on each micro-batch."""
    run = _new_run(spark, folder)
    process_available(
        reports.daily_summary(replay_feed(run.bank, "card_transactions"), run)
    )
    return run.bank["daily_summary"]


def stream_rolling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals over a 24-hour window that slides hourly, updated on each micro-batch."""
    run = _new_run(spark, folder)
    process_available(
        reports.rolling_report(replay_feed(run.bank, "card_transactions"), run)
    )
    return run.bank["rolling_report"]


ROLLING_REPORT_SQL = """
SELECT date_trunc('hour', created_at) - to_hours(hours_in) AS period_start,
       period_start + INTERVAL 24 HOURS AS period_end,
       coalesce(sum(amount), 0)::BIGINT AS total_amount, count(*) AS total_transactions,
       count(*) FILTER (is_flagged) AS flagged_transactions
FROM (SELECT *, unnest(range(24)) AS hours_in FROM card_transactions) GROUP BY 1
"""


def stream_fraud_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return flagged transactions matched to their fraud cases by a stream-stream join."""
    run = _new_run(spark, folder)
    transactions = replay_feed(run.bank, "card_transactions")
    process_available(
        reports.fraud_monitor(transactions, replay_feed(run.bank, "fraud_cases"), run)
    )
    return run.bank["fraudulent_activities"]


def stream_request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each streamed request, deduplicating redeliveries."""
    run = _new_run(spark, None)
    process_available(
        requests.request_intake(
            replay_feed(Bank.open(spark, folder), "money_requests"), run
        )
    )
    ingested = union_by_name(
        run.bank["money_requests"], run.bank["quarantined_money_requests"]
    )
    return ingested.selectExpr(
        "seq",
        f"{day_of('requested_at')} AS request_date",
        "coalesce(verdict, 'valid') AS verdict",
    )


REQUEST_INTAKE_SQL = """
SELECT DISTINCT seq, requested_at::DATE AS request_date, CASE
    WHEN coalesce(op_type, '') NOT IN ('transfer', 'withdrawal', 'deposit') THEN 'invalid_type'
    WHEN from_card_id IS NULL THEN 'missing_card'
    WHEN op_type = 'transfer' AND to_card_id IS NULL THEN 'missing_card'
    WHEN op_type = 'transfer' AND to_card_id = from_card_id THEN 'same_card'
    WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amount'
    ELSE 'valid'
END AS verdict
FROM money_requests
"""


def _run_streaming_settlement(
    spark: SparkSession,
    folder: str,
    request_filter: str = "true",
    verify_codes: bool = False,
) -> Bank:
    run = _new_run(spark, folder)
    replay_in_order(
        run.bank,
        "money_requests",
        ["requested_at", "seq"],
        lambda feed: requests.settlement(
            feed.filter(request_filter), run, verify_codes=verify_codes
        ),
    )
    return run.bank


def stream_live_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's state and fraud counts after streaming settlement with OTP checks."""
    bank = _run_streaming_settlement(spark, folder, verify_codes=True)
    otp_rejections = bank.added("money_outcomes").filter("reason = 'invalid_otp'")
    card_events = union_by_name(
        otp_rejections.selectExpr("card_id", "true AS code_refusals"),
        bank.ledger.filter("is_flagged").selectExpr(
            "from_card_id AS card_id", "true AS flagged_transactions"
        ),
    )
    fraud_report = fraudulent_activities(
        bank.ledger, bank.cards, bank.users, bank["fraud_cases"]
    )
    events = union_by_name(
        bank.cards.filter("is_blocked").selectExpr("user_id", "true AS blocked_cards"),
        with_owner(card_events, bank.cards).drop("card_id"),
        bank["fraud_cases"].selectExpr("user_id", "true AS case_count"),
        fraud_report.selectExpr("sender_id AS user_id", "true AS reported_cases"),
    )
    metric_cols = events.columns[1:]
    counts = aggregate(
        events, ["user_id"], *(f"count({name}) AS {name}" for name in metric_cols)
    )
    users = bank.users.selectExpr("id AS user_id", "total_balance", "is_vip")
    return users.join(counts, "user_id", "left").fillna(0, metric_cols)


def stream_atm_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Settle streamed ATM requests and return the final state of each card involved."""
    bank = _run_streaming_settlement(spark, folder, IS_ATM_REQUEST)
    request_counts = aggregate(
        bank.added("money_outcomes").filter("action IS DISTINCT FROM 'transfer'"),
        ["card_id"],
        "count_if(accepted) AS accepted_count",
        "count_if(NOT accepted) AS refused_count",
    )
    final_cards = bank.cards.selectExpr("id AS card_id", "balance", "is_blocked")
    return final_cards.join(request_counts, "card_id").fillna(0)


def stream_transfer_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Settle streamed transfers and return the final state of every card."""
    bank = _run_streaming_settlement(spark, folder, IS_TRANSFER_REQUEST)
    return with_transfer_totals(bank.cards, bank.added("money_outcomes")).selectExpr(
        "id AS card_id", "balance", "is_blocked", "sent_count", "received_count"
    )


def stream_account_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Stream card changes and return each customer's total balance, VIP flag and card counts."""
    run = _new_run(spark, folder)
    upkeep_fn = partial(requests.account_upkeep, run=run)
    replay_in_order(run.bank, "card_changes", ["changed_at", "seq"], upkeep_fn)
    return users_with_holdings(run.bank.users, run.bank.cards).selectExpr(
        "user_id", "total_balance", "is_vip", "total_cards", "blocked_cards"
    )


ACCOUNT_UPKEEP_SQL = f"""
WITH entries AS (
    SELECT id AS card_id, 0 AS step, user_id, balance FROM cards
    UNION
    SELECT card_id, dense_rank() OVER (ORDER BY changed_at, seq), if(is_delete, NULL, user_id),
           balance
    FROM card_changes
), spans AS (
    SELECT *, lead(step) OVER (PARTITION BY card_id ORDER BY step) AS next_step FROM entries
), refreshes AS (
    SELECT DISTINCT user_id, unnest([step, next_step]) AS moment FROM spans
), promoted AS (
    SELECT DISTINCT user_id, true AS peaked FROM refreshes JOIN spans USING (user_id)
    WHERE moment > 0 AND step <= moment AND (next_step IS NULL OR moment < next_step)
    GROUP BY user_id, moment HAVING sum(balance) >= 900000000
), owned AS (
    SELECT user_id, count(*) AS cards, count(*) FILTER (is_blocked) AS blocked
    FROM ({MERGE_CARD_CHANGES_SQL}) GROUP BY ALL
)
SELECT user_id, totals.total_balance, coalesce(peaked, is_vip) AS is_vip,
       coalesce(owned.cards, 0) AS total_cards, coalesce(blocked, 0) AS blocked_cards
FROM ({REFRESH_TOTALS_SQL}) AS totals JOIN bank_users ON id = user_id
LEFT JOIN promoted USING (user_id) LEFT JOIN owned USING (user_id)
"""
