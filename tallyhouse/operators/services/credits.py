"""Shared logic for loan and cashback credits, which never decrease a card's balance."""

from pyspark.sql import DataFrame

from tallyhouse.operators.rules.accounts import update_cards, write_cards
from tallyhouse.plans.relations import aggregate
from tallyhouse.plans.workspace import materialize
from tallyhouse.policy import Policy
from tallyhouse.sources.bank import Bank, Changes


def write_credits(bank: Bank, outcomes: DataFrame, policy: Policy) -> Changes:
    """Update the credited cards and refresh their owners' totals.

    Credits are never negative, so a card's maximum balance is also its final balance.
    """
    updates = materialize(
        aggregate(
            outcomes.filter("accepted"),
            ["card_id", "owner_id AS user_id"],
            "max(card_balance) AS card_balance",
            "bool_or(card_blocked) AS card_blocked",
        )
    )
    return write_cards(bank, update_cards(bank.cards, updates), updates, policy)
