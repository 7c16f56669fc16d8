"""Post accepted requests to the ledger and apply the fraud rules."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.operators.rules import fraud, tails
from tallyhouse.operators.settlement.legs import Batch
from tallyhouse.operators.settlement.screening import MONEY_ACTIONS
from tallyhouse.plans.relations import prefilter_by_keys
from tallyhouse.plans.workspace import materialize, store
from tallyhouse.policy import Policy
from tallyhouse.sources.bank import Bank, Changes
from tallyhouse.sources.schemas import TAILS


def recent_uses(bank: Bank, batch: Batch, policy: Policy) -> DataFrame:
    """Return stored ledger rows that can count towards the velocity of a request in the batch."""
    window_start = batch.start - timedelta(seconds=policy.velocity_seconds)
    in_window = f"created_at BETWEEN {timestamp_literal(window_start)} AND {timestamp_literal(batch.end)}"
    history = bank.ledger_since(window_start.date()).filter(in_window)
    return materialize(history.selectExpr("id", "from_card_id", "created_at"))


def get_card_history(
    bank: Bank, batch: Batch, policy: Policy
) -> tuple[DataFrame, Changes]:
    """Return the per-card lookback history (tails) that the fraud rules need for a batch.

    If the tails are due for a refresh, they are computed once, used for this batch and returned
    as changes for later batches.
    """
    batch_date = batch.start.date()
    tail_changes = (
        tails.keep_tails(bank, batch_date, policy) if batch.size else Changes()
    )
    if tail_changes.replace:
        ledger = store(tail_changes.replace[TAILS])
        tail_changes = replace(tail_changes, replace={TAILS: ledger})
    else:
        ledger = tails.get_lookback_history(bank, batch_date, policy)
    senders = batch.operations.filter("reason IS NULL").selectExpr(
        "card_id AS from_card_id"
    )
    history = ledger.filter(
        f"from_card_id IS NOT NULL AND created_at <= {timestamp_literal(batch.end)}"
    )
    return prefilter_by_keys(history, senders, batch.size), tail_changes


def with_transaction_ids(outcomes: DataFrame, last_id: int) -> DataFrame:
    """Add ``ledger_id`` to accepted transfers and ATM requests, increasing in settlement order."""
    should_post = f"accepted AND action IN {MONEY_ACTIONS}"
    return outcomes.selectExpr(
        "*", f"IF({should_post}, {last_id}L + position, NULL) AS ledger_id"
    )


def build_ledger_rows(outcomes: DataFrame) -> DataFrame:
    """Build one successful, initially unflagged ledger row per outcome with a ``ledger_id``."""
    return outcomes.filter("ledger_id IS NOT NULL").selectExpr(
        "ledger_id AS id",
        "card_id AS from_card_id",
        "to_card_id",
        "amount",
        "'success' AS status",
        "action AS transaction_type",
        "requested_at AS created_at",
        "false AS is_flagged",
    )


def post_to_ledger(
    new_rows: DataFrame, history: DataFrame, cards: DataFrame, policy: Policy
) -> Changes:
    """Append ledger rows with the flags, cases and audit logs produced by the three fraud rules."""
    flag_expr = f"IF({fraud.FLAGGING_HIT}, true, is_flagged) AS is_flagged"
    evaluated = materialize(fraud.evaluate_new_rows(new_rows, history, policy))
    hits = fraud.get_rule_hits(evaluated, cards)
    return Changes(
        append={
            "card_transactions": evaluated.selectExpr(
                "* EXCEPT (is_flagged)", flag_expr
            ),
            "fraud_cases": fraud.build_fraud_cases(hits),
            "audit_logs": fraud.build_anomaly_logs(hits),
        }
    )
