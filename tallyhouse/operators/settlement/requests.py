"""Settle transfers, ATM requests and scheduled payments, and build the resulting table changes."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import timestamp_literal
from tallyhouse.functions.money import total
from tallyhouse.operators.reports import due_payments
from tallyhouse.operators.rules.accounts import update_cards, write_cards
from tallyhouse.operators.settlement import posting
from tallyhouse.operators.settlement.engine import settle
from tallyhouse.operators.settlement.legs import Batch
from tallyhouse.operators.settlement.screening import screen_money_requests
from tallyhouse.plans.ordered import number_rows
from tallyhouse.plans.relations import aggregate
from tallyhouse.plans.workspace import run_concurrently, materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes


def settle_and_post(
    bank: Bank, batch: Batch, policy: Policy
) -> tuple[DataFrame, Changes]:
    """Settle a batch; return its outcomes and changes to cards, customers, ledger, cases and logs."""
    settlement, (history, tail_changes), last_id = run_concurrently(
        bank.spark,
        lambda: settle(
            batch, bank.cards, posting.recent_uses(bank, batch, policy), policy
        ),
        lambda: posting.get_card_history(bank, batch, policy),
        lambda: bank.last_id("card_transactions"),
    )

    def post_outcomes() -> tuple[DataFrame, Changes]:
        outcomes = materialize(
            posting.with_transaction_ids(settlement.outcomes, last_id)
        )
        new_rows = posting.build_ledger_rows(outcomes)
        return outcomes, posting.post_to_ledger(new_rows, history, bank.cards, policy)

    (outcomes, ledger_changes), account_changes = run_concurrently(
        bank.spark,
        post_outcomes,
        lambda: write_cards(bank, settlement.cards, settlement.owners, policy),
    )
    id_changes = Changes(last_ids={"card_transactions": last_id + batch.size})
    return outcomes, ledger_changes + tail_changes + account_changes + id_changes


def money_outcomes(outcomes: DataFrame) -> Changes:
    """Record the outcomes of money requests, each with the id of the ledger row it created."""
    records = outcomes.drop("transaction_id").withColumnRenamed(
        "ledger_id", "transaction_id"
    )
    return Changes(append={"money_outcomes": records})


def settle_money_requests(
    bank: Bank,
    requests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    verify_codes: bool = False,
) -> Changes:
    """Settle transfers and ATM requests in ``(requested_at, seq)`` order.

    With ``verify_codes``, a large transfer is rejected unless its OTP matches the expected code.
    """
    batch = Batch.of(screen_money_requests(requests, bank.cards, policy, verify_codes))
    outcomes, changes = settle_and_post(bank, batch, policy)
    return changes + money_outcomes(outcomes)


def collect_payments(
    bank: Bank, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Transfer each due payment to the collection card, in id order, and record its outcome."""
    requests = due_payments(bank.payments, as_of).selectExpr(
        "id AS seq",
        f"{timestamp_literal(as_of)} AS requested_at",
        "'transfer' AS op_type",
        "card_id AS from_card_id",
        f"{policy.collection_card_id}L AS to_card_id",
        "amount",
    )
    outcomes, changes = settle_and_post(
        bank, Batch.of(screen_money_requests(requests, bank.cards)), policy
    )
    payment_outcomes = outcomes.selectExpr(
        "*",
        "seq AS payment_id",
        "IF(accepted, 'completed', 'failed') AS status",
        "ledger_id AS transaction_id",
    )
    status_updates = payment_outcomes.selectExpr(
        "payment_id AS id", "status AS new_status"
    )
    payments = bank.payments.join(status_updates, "id", "left").selectExpr(
        "* EXCEPT (status, new_status)", "coalesce(new_status, status) AS status"
    )
    return changes + Changes(
        {"scheduled_payments": payments}, {"payment_outcomes": payment_outcomes}
    )


def with_transfer_totals(cards: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the sums and counts of accepted outgoing and incoming transfers to every card."""
    legs = outcomes.filter("accepted AND action = 'transfer'").selectExpr(
        "stack(2, card_id, true, to_card_id, false) AS (id, outgoing)", "amount"
    )
    totals = aggregate(
        legs,
        ["id"],
        f"{total('amount', 'outgoing')} AS debited",
        f"{total('amount', 'NOT outgoing')} AS credited",
        "count_if(outgoing) AS sent_count",
        "count_if(NOT outgoing) AS received_count",
    )
    return cards.join(totals, "id", "left").fillna(0, ["balance", *totals.columns])


def post_transfers(bank: Bank, requests: DataFrame) -> Changes:
    """Post pre-approved transfers, checking only that they are well formed.

    A request without a positive amount and two different known cards is left pending.
    """
    approved = requests.filter("amount > 0 AND from_card_id <> to_card_id")
    for join_key in ("from_card_id", "to_card_id"):
        approved = approved.join(
            bank.cards.selectExpr(f"id AS {join_key}"), join_key, "left_semi"
        )
    approved = approved.selectExpr(
        "seq",
        "requested_at",
        "'transfer' AS action",
        "from_card_id AS card_id",
        "to_card_id",
        "amount",
        "true AS accepted",
    )
    (numbered, row_count), last_id = run_concurrently(
        bank.spark,
        lambda: number_rows(approved, ["requested_at", "seq"], "position"),
        lambda: bank.last_id("card_transactions"),
    )
    outcomes = posting.with_transaction_ids(numbered, last_id)
    affected_cards = with_transfer_totals(bank.cards, outcomes).filter(
        "sent_count + received_count > 0"
    )
    updates = affected_cards.selectExpr(
        "id AS card_id",
        "balance + credited - debited AS card_balance",
        "false AS card_blocked",
    )
    return money_outcomes(outcomes) + Changes(
        replace={"cards": update_cards(bank.cards, updates)},
        append={"card_transactions": posting.build_ledger_rows(outcomes)},
        last_ids={"card_transactions": last_id + row_count},
    )
