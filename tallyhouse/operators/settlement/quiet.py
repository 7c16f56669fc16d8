"""Identify, in SQL, the accounts that can skip settlement simulation.

An account is *quiet* if, whichever of its requests are accepted, it can cover every debit and no
rule can block one of its cards. It never rejects a request, so it needs no simulation. Rows must
be partitioned by ``lane``, a hash of their ``ADDRESS`` columns; nothing here shuffles.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators.settlement import account as kinds
from tallyhouse.operators.settlement.account import Terms
from tallyhouse.operators.settlement.legs import ADDRESS

_ACCOUNT_PARTITION_CLAUSE = f"PARTITION BY {', '.join(ADDRESS)}, lane"

_DEBIT_KINDS = (kinds.SEND, kinds.WITHDRAW)
_CREDIT_KINDS = (kinds.RECEIVE, kinds.DEPOSIT, kinds.LEND, kinds.REWARD)
_VELOCITY_KINDS = (kinds.USED, *_DEBIT_KINDS, kinds.DEPOSIT)
_DISRUPTIVE_KINDS = (kinds.BLOCK, kinds.BEQUEATH, kinds.INHERIT)


def mark_quiet(legs: DataFrame, params: Terms) -> DataFrame:
    """Add a ``quiet`` flag that is constant per account and false for sliced accounts."""
    account_window = f"OVER ({_ACCOUNT_PARTITION_CLAUSE})"
    debits, credits = (
        f"try_sum(IF(at IS NOT NULL AND kind IN {leg_kinds}, amount, 0)) {account_window}"
        for leg_kinds in (_DEBIT_KINDS, _CREDIT_KINDS)
    )
    max_sweep = f"try_multiply({debits} div 100 + 1, {params.savings_percent})"
    min_balance = f"min(IF(kind IN {_DEBIT_KINDS}, balance, NULL)) {account_window}"
    headroom = f"coalesce(try_subtract(coalesce(limit_amount, {2**62}L), balance), -1)"
    min_headroom = f"min(IF(card_id IS NULL, NULL, {headroom})) {account_window}"
    earlier_use_at = f"lag(at, {params.earlier_uses}) OVER ({_ACCOUNT_PARTITION_CLAUSE}, used_card ORDER BY at)"
    exceeds_velocity = (
        f"used_card IS NOT NULL AND at - {earlier_use_at} <= {params.window_micros}"
    )
    is_quiet = f"""NOT bool_or((slice <> 0 OR blocked OR hurried OR kind IN {_DISRUPTIVE_KINDS}) IS TRUE) {account_window}
        AND ({min_balance} IS NULL OR try_add({debits}, {max_sweep}) <= {min_balance})
        AND try_add({credits}, {max_sweep}) <= {min_headroom}"""
    return (
        legs.selectExpr(
            "*", f"IF(kind IN {_VELOCITY_KINDS}, card_id, NULL) AS used_card"
        )
        .selectExpr("*", f"{exceeds_velocity} AS hurried")
        .selectExpr("* EXCEPT (used_card, hurried)", f"({is_quiet}) IS TRUE AS quiet")
    )
