"""Emergency blocks of cards reported lost or stolen."""

from pyspark.sql import DataFrame

from tallyhouse.operators.rules.accounts import update_cards, write_cards
from tallyhouse.operators.views import with_card
from tallyhouse.plans.relations import aggregate, skew_join
from tallyhouse.plans.workspace import materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes


def validate_block_requests(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Convert block requests to operations, rejecting any not made by the card's owner."""
    return with_card(requests, cards).selectExpr(
        "seq",
        "requested_at",
        "'block' AS action",
        "user_id",
        "card_id",
        "card",
        "IF(card.user_id = user_id, NULL, 'not_owner') AS reason",
    )


def build_block_records(requests: DataFrame) -> Changes:
    """Build a block event and an audit log row for every request, including rejected ones."""
    events = requests.selectExpr("user_id", "reason", "requested_at AS blocked_at")
    logs = requests.selectExpr(
        "concat('card reported by user ', coalesce(string(user_id), 'unknown')) AS message",
        "requested_at AS created_at",
    )
    return Changes(append={"blocked_users": events, "audit_logs": logs})


def emergency_block(
    bank: Bank, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Block the reported cards. Request order does not matter, and user statuses are unchanged."""
    validated = materialize(validate_block_requests(requests, bank.cards))
    block_updates = aggregate(
        validated.filter("reason IS NULL"),
        ["card_id", "user_id"],
        "NULL AS card_balance",
        "true AS card_blocked",
    )
    outcomes = skew_join(
        validated, block_updates.drop("user_id"), "card_id"
    ).selectExpr(
        "* EXCEPT (card_balance, card_blocked)",
        "reason IS NULL AS accepted",
        "card.balance AS card_balance",
        "coalesce(card_blocked, card.is_blocked) AS card_blocked",
    )
    return (
        write_cards(
            bank, update_cards(bank.cards, block_updates), block_updates, policy
        )
        + build_block_records(requests)
        + Changes(append={"service_outcomes": outcomes})
    )
