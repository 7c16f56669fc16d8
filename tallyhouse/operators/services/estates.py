"""Estate settlement: transfer a deceased customer's funds to an heir and close their accounts."""

from pyspark.sql import DataFrame

from tallyhouse.operators.rules.accounts import write_cards
from tallyhouse.operators.settlement.engine import settle
from tallyhouse.operators.settlement.legs import Batch
from tallyhouse.operators.views import users_with_holdings, with_card
from tallyhouse.plans.relations import skew_join
from tallyhouse.plans.workspace import run_concurrently, materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes


def validate_estate_requests(
    requests: DataFrame, users: DataFrame, cards: DataFrame
) -> DataFrame:
    """Convert estate requests to operations between the heir (``card``) and deceased (``other``).

    ``amount`` is the cached total balance, which is transferred if none of the deceased's cards
    has been updated yet. Otherwise the live total is used, starting from ``other.balance``.
    """
    deceased = users_with_holdings(users, cards).selectExpr(
        "user_id",
        "greatest(total_balance, 0) AS cached_wealth",
        """struct(CAST(NULL AS BIGINT) AS id, user_id, live_balance AS balance,
                  false AS is_blocked, CAST(NULL AS BIGINT) AS limit_amount) AS other""",
    )
    return with_card(skew_join(requests, deceased, "user_id"), cards).selectExpr(
        "seq",
        "requested_at",
        "'estate' AS action",
        "user_id",
        "card_id",
        "card",
        "other",
        "cached_wealth AS amount",
        "IF(other IS NULL, 'no_wealth', NULL) AS reason",
    )


def build_estate_records(outcomes: DataFrame) -> Changes:
    """Build a block event and an audit log row for each settled estate."""
    settled = outcomes.filter("accepted AND action = 'estate'")
    block_events = settled.selectExpr(
        "user_id", "'deceased' AS reason", "requested_at AS blocked_at"
    )
    audit_logs = settled.selectExpr(
        "concat('estate of user ', user_id, ' passed to card ', card_id) AS message",
        "requested_at AS created_at",
    )
    return Changes(append={"blocked_users": block_events, "audit_logs": audit_logs})


def settle_estates(
    bank: Bank, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Settle estates in order. Each estate includes funds inherited earlier in the batch."""
    batch = Batch.of(validate_estate_requests(requests, bank.users, bank.cards))
    settlement = settle(batch, bank.cards, None, policy)
    outcomes, account_changes = run_concurrently(
        bank.spark,
        lambda: materialize(settlement.outcomes.withColumnRenamed("moved", "credit")),
        lambda: write_cards(bank, settlement.cards, settlement.owners, policy),
    )
    return (
        account_changes
        + build_estate_records(outcomes)
        + Changes(append={"service_outcomes": outcomes})
    )
