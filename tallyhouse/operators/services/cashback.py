"""Cashback: a percentage of a successful transaction, credited to its card at most once."""

from pyspark.sql import DataFrame

from tallyhouse.functions.money import percent_of
from tallyhouse.operators.rules.accounts import is_over_limit
from tallyhouse.operators.services.credits import write_credits
from tallyhouse.operators.views import IS_SUCCESSFUL, with_card
from tallyhouse.plans.ordered import SliceBoundaries, Timelines, running_sum
from tallyhouse.plans.relations import aggregate, skew_join, prefilter_by_keys
from tallyhouse.plans.workspace import counted, materialize, store
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.sources.bank import Bank, Changes

# The log message that marks a transaction's cashback as paid.
PAID_MESSAGE = "cashback paid"

_CLAIM_ORDER = "struct(requested_at, seq)"
_IS_PAYABLE = "reason IS NULL"


def _get_payout_logs(bank: Bank) -> DataFrame:
    return (
        bank.or_empty("audit_logs")
        .filter(f"message = '{PAID_MESSAGE}'")
        .select("transaction_id")
    )


def _get_paid_transactions(bank: Bank) -> DataFrame:
    return aggregate(_get_payout_logs(bank), ["transaction_id"], "true AS was_paid")


def with_transactions(requests: DataFrame, bank: Bank) -> DataFrame:
    """Enrich claims with their transaction's ``card_id``, ``spent``, ``status`` and ``was_paid``."""
    claims, claim_count = counted(
        requests.selectExpr("seq", "requested_at", "transaction_id", "pct")
    )
    claimed_ids = claims.select("transaction_id")
    ledger = bank.ledger.selectExpr(
        "id AS transaction_id", "from_card_id AS card_id", "amount AS spent", "status"
    )
    paid = prefilter_by_keys(_get_paid_transactions(bank), claimed_ids, claim_count)
    transactions = prefilter_by_keys(ledger, claimed_ids, claim_count).join(
        paid, "transaction_id", "full"
    )
    return skew_join(claims, transactions, "transaction_id")


def _validate_each_claim(claims: DataFrame, cards: DataFrame) -> DataFrame:
    """Validate each claim independently, returning operations whose ``amount`` is the credit."""
    is_eligible = f"{IS_SUCCESSFUL} AND spent >= 0 AND NOT card.is_blocked"
    return with_card(claims, cards).selectExpr(
        "seq",
        "requested_at",
        "'cashback' AS action",
        "transaction_id",
        "card_id",
        "card",
        f"{percent_of('spent', 'pct')} AS amount",
        f"""CASE WHEN pct IS NULL OR pct < 0 THEN 'invalid_amount'
                 WHEN was_paid THEN 'already_paid'
                 WHEN ({is_eligible}) IS NOT TRUE THEN 'not_eligible' END AS reason""",
    )


def validate_claims(claims: DataFrame, cards: DataFrame) -> DataFrame:
    """Convert :func:`with_transactions` output to operations, at most one payable per transaction.

    A transaction's first eligible claim fails only if its card is blocked, so later ones fail too.
    If it is paid, :func:`mark_duplicate_claims` corrects the rejection reason on the later ones.
    """
    validated = materialize(_validate_each_claim(claims, cards))
    return _reject_later_claims(
        validated, "reason IS NULL", "reason IS NULL", "not_eligible"
    )


def mark_duplicate_claims(outcomes: DataFrame) -> DataFrame:
    """Mark a claim ``already_paid`` if an earlier claim for the same transaction was accepted."""
    return _reject_later_claims(
        outcomes, "accepted", "reason = 'not_eligible'", "already_paid"
    )


def _reject_later_claims(
    claims: DataFrame, first_filter: str, reject_filter: str, reason: str
) -> DataFrame:
    """Set ``reason`` on claims that follow their transaction's earliest ``first_filter`` match.

    Only claims matching ``reject_filter`` are updated.
    """
    first_claims = aggregate(
        claims.filter(first_filter),
        ["transaction_id"],
        f"min({_CLAIM_ORDER}) AS earliest",
    )
    return skew_join(claims, first_claims, "transaction_id").selectExpr(
        "* EXCEPT (reason, earliest)",
        f"IF({reject_filter} AND {_CLAIM_ORDER} > earliest, '{reason}', reason) AS reason",
    )


def _pay_claims(claims: Timelines, paid_only: bool = False) -> DataFrame:
    """Apply each card's credits in order until one takes the balance over the card's limit.

    Credits are never negative, so the paid claims form a prefix: the first claim, plus each later
    one for which the sum of earlier credits leaves the card within its limit. The second running
    sum is only needed to report the balance on rejected claims.
    """
    was_blocked = is_over_limit("card.balance + claimed - amount", "card.limit_amount")
    is_blocked = is_over_limit("card.balance + credited", "card.limit_amount")
    evaluated = claims.running(
        claimed=running_sum(f"IF({_IS_PAYABLE}, amount, 0)"),
        claims=running_sum(f"int({_IS_PAYABLE})"),
    ).transform(
        lambda df: df.selectExpr(
            "*", f"{_IS_PAYABLE} AND (claims = 1 OR NOT {was_blocked}) AS accepted"
        )
    )
    if paid_only:
        outcomes = evaluated.rows.filter("accepted").selectExpr(
            "*", "claimed AS credited"
        )
    else:
        outcomes = evaluated.running(
            credited=running_sum("IF(accepted, amount, 0)")
        ).rows
    return outcomes.selectExpr(
        "* EXCEPT (card, reason, amount, claimed, claims, credited)",
        "IF(accepted, NULL, coalesce(reason, 'not_eligible')) AS reason",
        "IF(accepted, amount, 0) AS credit",
        "card.user_id AS owner_id",
        "card.balance + credited AS card_balance",
        f"card.is_blocked OR claims > 0 AND {is_blocked} AS card_blocked",
    )


def build_cashback_records(outcomes: DataFrame) -> Changes:
    """Build the audit log rows that prevent duplicate cashback payouts."""
    payout_logs = outcomes.filter("accepted AND action = 'cashback'").selectExpr(
        "transaction_id", f"'{PAID_MESSAGE}' AS message", "requested_at AS created_at"
    )
    return Changes(append={"audit_logs": payout_logs})


def apply_cashback(
    bank: Bank, requests: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Pay claims in order, each at its own percentage, ignoring transaction type and fraud flag."""
    claims = validate_claims(with_transactions(requests, bank), bank.cards)
    outcomes = store(
        _pay_claims(Timelines.of(store(claims), ["card_id"], ["requested_at", "seq"]))
    )
    return (
        write_credits(bank, outcomes, policy)
        + build_cashback_records(outcomes)
        + Changes(append={"service_outcomes": mark_duplicate_claims(outcomes)})
    )


def judge_cashback_run(
    bank: Bank, policy: Policy = DEFAULT_POLICY, paid_only: bool = False
) -> Changes:
    """Compute standard-rate cashback for every successful unflagged transaction, in id order.

    Each outcome is written to ``cashback_outcomes``. With ``paid_only``, only payouts are written,
    and previously paid transactions are filtered out before the card join and window functions.
    """
    claims = bank.ledger.filter(f"{IS_SUCCESSFUL} AND NOT is_flagged").selectExpr(
        "id AS transaction_id", "from_card_id AS card_id", "amount AS spent"
    )
    boundaries = SliceBoundaries.sample(claims, ["card_id"], ["transaction_id"])
    if paid_only:
        unpaid = claims.join(_get_payout_logs(bank), "transaction_id", "left_anti")
        enriched = unpaid.selectExpr("*", "false AS was_paid")
    else:
        enriched = claims.join(_get_paid_transactions(bank), "transaction_id", "left")
    order_exprs = (
        "transaction_id AS seq",
        "CAST(NULL AS TIMESTAMP_NTZ) AS requested_at",
    )
    literals = ("'success' AS status", f"{policy.cashback_percent} AS pct")
    # A shuffle hash join avoids sorting the much larger ledger in an order the windows cannot reuse.
    validated = _validate_each_claim(
        enriched.selectExpr("*", *order_exprs, *literals),
        bank.cards.hint("shuffle_hash"),
    )
    validated = validated.filter(_IS_PAYABLE if paid_only else "true")
    projected = validated.drop("seq", "requested_at", "action")
    settled = _pay_claims(
        Timelines.behind(boundaries, projected, ["card_id"], ["transaction_id"]),
        paid_only,
    )
    outcomes = settled.selectExpr(*order_exprs, "'cashback' AS action", "*")
    return Changes(replace={"cashback_outcomes": outcomes})


def pay_cashback_run(bank: Bank, policy: Policy = DEFAULT_POLICY) -> Changes:
    """Credit the cards and log the payouts listed in ``cashback_outcomes``."""
    outcomes = bank["cashback_outcomes"].selectExpr(
        "*",
        "reason IS NULL AS accepted",
        "'cashback' AS action",
        "NULL AS requested_at",
    )
    return write_credits(bank, outcomes, policy) + build_cashback_records(outcomes)
