"""Watchlists of cards at risk of an automatic block or regulatory action."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.clock import calendar_days_between, timestamp_literal
from tallyhouse.operators.reports import due_payments
from tallyhouse.operators.views import IS_SUCCESSFUL
from tallyhouse.plans.relations import aggregate, skew_join, union_by_name
from tallyhouse.policy import DEFAULT_POLICY, Policy


def limit_warnings(
    cards: DataFrame,
    requests: DataFrame,
    payments: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return unblocked cards that the limit rule would block if all pending credits were posted.

    Pending credits are deposits, transfers and (for the collection card) payments due by ``as_of``.
    Transfers and payments count only if the sender is another known, unblocked card. Blocks are
    permanent, and every scheduled payment fails once the collection card is blocked. A card marked
    ``already_over`` is blocked by its first credit.
    """
    pending_transfers = union_by_name(
        requests.filter("op_type = 'transfer'").select(
            "from_card_id", "to_card_id", "amount"
        ),
        due_payments(payments, as_of).selectExpr(
            "card_id AS from_card_id",
            f"{policy.collection_card_id}L AS to_card_id",
            "amount",
        ),
    )
    unblocked_cards = cards.filter("NOT is_blocked")
    senders = unblocked_cards.selectExpr("id AS from_card_id")
    eligible_transfers = skew_join(
        pending_transfers, senders, "from_card_id", "left_semi"
    )
    credits = union_by_name(
        eligible_transfers.selectExpr(
            "nullif(to_card_id, from_card_id) AS id", "amount"
        ),
        requests.filter("op_type = 'deposit'").selectExpr(
            "from_card_id AS id", "amount"
        ),
    )
    incoming = aggregate(
        credits.filter("amount > 0"), ["id"], "sum(amount) AS incoming"
    )
    with_headroom = unblocked_cards.join(incoming, "id").selectExpr(
        "id AS card_id",
        "user_id",
        "limit_amount - coalesce(balance, 0) AS headroom",
        "incoming",
    )
    return with_headroom.filter("incoming > headroom").selectExpr(
        "*", "headroom < 0 AS already_over"
    )


def dormant_cards(
    cards: DataFrame, ledger: DataFrame, as_of: datetime, min_idle_days: int = 90
) -> DataFrame:
    """Return unblocked cards with a positive balance that are idle for ``min_idle_days`` or more.

    Only successful transactions initiated by the card count as activity, not incoming transfers.
    A card with no activity is idle from its issue date.
    """
    now = timestamp_literal(as_of)
    last_activity = aggregate(
        ledger.filter(f"{IS_SUCCESSFUL} AND created_at <= {now}"),
        ["from_card_id AS id"],
        "max(created_at) AS last_used_at",
    )
    funded_cards = cards.filter("NOT is_blocked AND balance > 0").join(
        last_activity, "id", "left"
    )
    return funded_cards.selectExpr(
        "id AS card_id",
        "user_id",
        "balance",
        "last_used_at",
        f"{calendar_days_between('coalesce(last_used_at, created_at)', now)} AS idle_days",
    ).filter(f"idle_days >= {min_idle_days}")
