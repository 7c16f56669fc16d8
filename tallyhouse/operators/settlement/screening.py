"""Validation checks for transfers and ATM requests that do not depend on other requests."""

from pyspark.sql import DataFrame

from tallyhouse.operators.rules.fraud import is_large
from tallyhouse.operators.views import with_card
from tallyhouse.policy import DEFAULT_POLICY, Policy

IS_TRANSFER_REQUEST = "op_type = 'transfer'"
IS_ATM_REQUEST = "op_type IS DISTINCT FROM 'transfer'"
MONEY_ACTIONS = "('transfer', 'withdrawal', 'deposit')"

IS_INVALID_AMOUNT = "(amount IS NULL OR amount <= 0)"
IS_RECEIVER_OPEN = "(other.is_blocked IS FALSE)"


def screen_money_requests(
    requests: DataFrame,
    cards: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    verify_codes: bool = False,
) -> DataFrame:
    """Convert money requests to operations, setting ``reason`` on those rejected up front.

    This includes debits from already blocked cards, because a blocked card stays blocked.
    """
    requires_otp = f"{IS_TRANSFER_REQUEST} AND {is_large(policy)}"
    is_invalid_otp = f"{requires_otp} AND (otp_code = expected_otp) IS NOT TRUE"
    operations = requests.selectExpr(
        "seq",
        "requested_at",
        "op_type AS action",
        "from_card_id AS card_id",
        f"IF({IS_TRANSFER_REQUEST}, to_card_id, NULL) AS to_card_id",
        "amount",
        f"{is_invalid_otp if verify_codes else 'false'} AS code_fails",
    )
    return with_card(
        with_card(operations, cards), cards, "to_card_id", "other"
    ).selectExpr(
        "* EXCEPT (code_fails)",
        f"""CASE WHEN code_fails THEN 'invalid_otp'
                 WHEN card_id = to_card_id THEN 'same_card'
                 WHEN {IS_INVALID_AMOUNT} THEN 'invalid_amount'
                 WHEN (action IN {MONEY_ACTIONS}) IS NOT TRUE THEN 'invalid_type'
                 WHEN card IS NULL THEN 'unknown_card'
                 WHEN card.is_blocked AND action <> 'deposit' THEN 'blocked_or_insufficient'
            END AS reason""",
    )


def screen_transfers(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Validate each transfer independently against current card state, without changing balances."""
    reason_expr = f"""CASE WHEN reason IS NOT NULL THEN reason
                      WHEN card.balance < amount THEN 'blocked_or_insufficient'
                      WHEN NOT {IS_RECEIVER_OPEN} THEN 'receiver_unavailable' END"""
    return screen_money_requests(requests, cards).selectExpr(
        "seq", f"{reason_expr} IS NULL AS accepted", f"{reason_expr} AS reason"
    )


def validate_request_fields(requests: DataFrame) -> DataFrame:
    """Validate each money request's fields, without a card lookup, and add a ``verdict`` column."""
    return requests.selectExpr(
        "*",
        f"""CASE WHEN (op_type IN {MONEY_ACTIONS}) IS NOT TRUE THEN 'invalid_type'
                 WHEN from_card_id IS NULL OR {IS_TRANSFER_REQUEST} AND to_card_id IS NULL
                     THEN 'missing_card'
                 WHEN {IS_TRANSFER_REQUEST} AND from_card_id = to_card_id THEN 'same_card'
                 WHEN {IS_INVALID_AMOUNT} THEN 'invalid_amount'
                 ELSE 'valid' END AS verdict""",
    )
