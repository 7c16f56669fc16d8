"""Account rules: balance limits, cached totals, VIP promotion, welcome logs and savings sweeps."""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import percent_of, total
from tallyhouse.operators.views import IS_SUCCESSFUL_TRANSFER, aggregate_holdings
from tallyhouse.plans.relations import aggregate, skew_join
from tallyhouse.plans.workspace import materialize
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes

# Text written to welcome logs and VIP promotion records.
WELCOME_MESSAGE = "Welcome Bonus is ready for new user: "
VIP_REASON = "high holdings"

IS_OPEN_SAVINGS = "card_type = 'savings' AND NOT is_blocked AND user_id IS NOT NULL"


def is_over_limit(balance: str = "balance", limit: str = "limit_amount") -> str:
    """Return the SQL predicate for the limit rule, which caps a card's balance, not its spending."""
    return f"coalesce({balance} > {limit}, false)"


def block_over_limit(cards: DataFrame) -> DataFrame:
    """Block cards whose balance exceeds their limit, marking changed rows ``newly_blocked``."""
    return cards.selectExpr(
        "* EXCEPT (is_blocked)",
        f"is_blocked OR {is_over_limit()} AS is_blocked",
        f"NOT is_blocked AND {is_over_limit()} AS newly_blocked",
    )


def update_cards(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``(card_id, card_balance, card_blocked)`` updates, one per card.

    Updated cards are marked ``written``. Nulls keep the stored value, and cards are never unblocked.
    """
    card_updates = updates.selectExpr(
        "card_id AS id", "card_balance", "card_blocked", "true AS written"
    )
    return cards.join(card_updates, "id", "left").selectExpr(
        "* EXCEPT (balance, is_blocked, card_balance, card_blocked)",
        "coalesce(card_balance, balance) AS balance",
        "is_blocked OR card_blocked IS TRUE AS is_blocked",
    )


def block_cards(cards: DataFrame, cards_to_block: DataFrame) -> DataFrame:
    """Block every card listed in the ``card_id`` column of ``cards_to_block``."""
    block_updates = aggregate(
        cards_to_block, ["card_id"], "NULL AS card_balance", "true AS card_blocked"
    )
    return update_cards(cards, block_updates)


def compute_owner_totals(cards: DataFrame, affected_users: DataFrame) -> DataFrame:
    """Compute ``new_total``, ``peak_total`` and ``closed`` for each affected ``user_id``.

    ``affected_users`` may contain duplicates and two optional columns: ``overshoot``, how far the
    user's peak total exceeded the closing total, and ``closed``, whether an estate settlement
    closed the user's accounts.
    """
    input_columns = affected_users.columns
    owners = aggregate(
        affected_users,
        ["user_id"],
        f"{'max(overshoot)' if 'overshoot' in input_columns else '0L'} AS overshoot",
        f"{'bool_or(closed)' if 'closed' in input_columns else 'false'} AS closed",
    )
    return owners.join(aggregate_holdings(cards), "user_id", "left").selectExpr(
        "user_id",
        "coalesce(live_balance, 0) AS new_total",
        "coalesce(live_balance, 0) + overshoot AS peak_total",
        "closed",
    )


def refresh_totals(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Apply the output of :func:`compute_owner_totals` and mark updated users ``refreshed``."""
    return users.join(
        totals.withColumnRenamed("user_id", "id"), "id", "left"
    ).selectExpr(
        "* EXCEPT (total_balance, status, new_total, closed)",
        "coalesce(new_total, total_balance) AS total_balance",
        "IF(closed, 'blocked', status) AS status",
        "new_total IS NOT NULL AS refreshed",
    )


def promote_vips(
    users: DataFrame,
    vip_users: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    by: str = "total_balance",
) -> DataFrame:
    """Promote users who meet the VIP threshold; ``new_record`` marks those not in ``vip_users``.

    User status is ignored, and existing VIPs are never demoted.
    """
    meets_threshold = f"coalesce({by} >= {policy.vip_total}, false)"
    existing_vips = vip_users.selectExpr("user_id AS id", "true AS listed")
    return users.join(existing_vips, "id", "left").selectExpr(
        "* EXCEPT (is_vip, listed)",
        f"IF({meets_threshold}, true, is_vip) AS is_vip",
        f"{meets_threshold} AND listed IS NULL AS new_record",
    )


def build_vip_records(new_vips: DataFrame) -> DataFrame:
    """Build one ``vip_users`` row per user."""
    return new_vips.selectExpr("id AS user_id", f"'{VIP_REASON}' AS reason")


def record_promotions(promoted: DataFrame) -> Changes:
    """Return the changes that persist the output of :func:`promote_vips`."""
    vip_records = build_vip_records(promoted.filter("new_record"))
    return Changes(replace={"bank_users": promoted}, append={"vip_users": vip_records})


def write_cards(
    bank: Bank,
    cards: DataFrame,
    affected_users: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> Changes:
    """Replace the cards, refresh the totals of the affected owners and promote new VIPs."""
    users = refresh_totals(
        bank.users, materialize(compute_owner_totals(cards, affected_users))
    )
    promoted = promote_vips(users, bank.or_empty("vip_users"), policy, by="peak_total")
    return Changes(replace={"cards": cards}) + record_promotions(promoted)


def build_welcome_logs(new_users: DataFrame) -> DataFrame:
    """Build one welcome log row per user. No bonus is actually credited."""
    return new_users.selectExpr(
        "id AS user_id", f"concat('{WELCOME_MESSAGE}', name) AS message", "created_at"
    )


def sweep_savings(
    ledger: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all card balances after sweeping a percentage of each transfer into savings.

    Funds go to the sender's oldest open savings card. The swept amount is truncated per transfer
    and may overdraw the sender. No other rules are triggered.
    """
    sweep_amounts = aggregate(
        ledger.filter(f"{IS_SUCCESSFUL_TRANSFER} AND amount > 0"),
        ["from_card_id AS id"],
        f"sum({percent_of('amount', policy.savings_percent)}) AS share",
    )
    savings_cards = aggregate(
        cards.filter(IS_OPEN_SAVINGS),
        ["user_id"],
        "min(struct(created_at, id)).id AS target_id",
    )
    sweeps = skew_join(
        sweep_amounts.join(cards.select("id", "user_id"), "id"),
        savings_cards,
        "user_id",
        "inner",
    )
    legs = sweeps.selectExpr(
        "stack(2, id, true, target_id, false) AS (id, outgoing)", "share"
    )
    sweep_totals = aggregate(
        legs,
        ["id"],
        f"{total('share', 'outgoing')} AS swept_out",
        f"{total('share', 'NOT outgoing')} AS swept_in",
    )
    balances = cards.select("id", "balance").join(sweep_totals, "id", "left").fillna(0)
    return balances.selectExpr(
        "id AS card_id",
        "swept_out",
        "swept_in",
        "balance + swept_in - swept_out AS balance",
    )
